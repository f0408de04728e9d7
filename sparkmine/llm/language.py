"""Language identification by prediction by partial matching over bytes.

Each language has a tree of byte contexts of up to ``order`` bytes, counted once
on training texts and then frozen.  A byte costs -log2 of its share in the longest
context that has seen it; every longer context that has not adds the cost of an
escape (method C: as many escapes as different bytes followed).  A text's code
length in a language is the sum over its bytes, and the shortest names the language.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmine.llm.common import documents, id_remainder, text_batches

UNDETERMINED = "und"


def byte_grams(texts: list[str], order: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, each after ``order`` zero bytes, and where each starts in it."""
    parts = [bytes(order) + t.encode("utf-8", "replace") for t in texts]
    starts = np.cumsum([0, *map(len, parts)])[:-1]
    return np.frombuffer(b"".join(parts), dtype=np.uint8), starts


@dataclass
class ContextTrees:
    """Frozen statistics of all languages.

    ``grams[k]``: the distinct strings of k + 1 bytes seen in training, as ascending integers;
    ``bits[k]``: a row of each one's cost by language; ``escape[k]``: the cost, by language, of leaving the
    context that grams[k] spells.
    """

    order: int
    languages: list[str]
    grams: list[np.ndarray]
    bits: list[np.ndarray]
    escape: list[np.ndarray]

    @classmethod
    def from_counts(cls, counts: pd.DataFrame, order: int) -> "ContextTrees":
        """``counts``: lang, gram (order + 1 bytes as an integer) and n."""
        languages = sorted(counts["lang"].unique())
        lang = np.searchsorted(languages, counts["lang"].to_numpy()) if len(languages) else np.zeros(0, int)
        gram, n = counts["gram"].to_numpy(np.int64), counts["n"].to_numpy(np.float64)
        trees = cls(order, languages, [], [], [])
        lower = np.full((1, len(languages)), 8.0)  # below all contexts, every byte costs 8 bits
        before = np.zeros(1, np.int64)  # the contexts of the next longer strings, at first the empty one
        for k in range(order + 1):
            own = gram & ((1 << 8 * (k + 1)) - 1)
            keys, at = np.unique(own, return_inverse=True)
            seen = np.zeros((len(keys), len(languages)))
            np.add.at(seen, (at, lang), n)
            contexts, of = np.unique(keys >> 8, return_inverse=True)
            total, different = np.zeros((2, len(contexts), len(languages)))
            np.add.at(total, of, seen)
            np.add.at(different, of, seen > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                leave = np.where(total > 0, -np.log2(different / (total + different)), 0.0)
                shorter = lower[np.searchsorted(before, keys & ((1 << 8 * k) - 1))] if k else lower
                bits = np.where(seen > 0, -np.log2(seen / (total + different)[of]), leave[of] + shorter)
            trees.grams.append(keys)
            trees.bits.append(bits.astype(np.float32))
            trees.escape.append(np.zeros((0, len(languages)), np.float32))
            # a context of k bytes is one of the strings of the level before (the zero bytes before a text are none)
            if k:
                spelled = np.zeros(trees.bits[k - 1].shape, np.float32)
                place = np.minimum(np.searchsorted(trees.grams[k - 1], contexts), len(spelled) - 1)
                found = trees.grams[k - 1][place] == contexts
                spelled[place[found]] = leave[found]
                trees.escape[k - 1] = spelled
            else:
                trees.root_escape = leave[0].astype(np.float32) if len(contexts) else np.zeros(len(languages), np.float32)
            before, lower = keys, bits
        return trees

    def scorer(self) -> "Scorer":
        return Scorer(self)


class Scorer:
    """Code lengths of many texts at once: each level's strings are found from those one byte shorter."""

    def __init__(self, trees: ContextTrees):
        n = len(trees.languages)
        self.order, self.languages = trees.order, trees.languages
        # row 0 of each table stands for strings not seen in training
        self.bits = [np.vstack([np.zeros((1, n), np.float32), b]) for b in trees.bits]
        self.escape = [np.vstack([np.zeros((1, n), np.float32), e]) for e in trees.escape[:-1]]
        self.root_escape = trees.root_escape
        self.next = []
        above = np.zeros(1, np.int64)
        for k, grams in enumerate(trees.grams):
            table = np.zeros((len(above) + 1) * 256, np.int32)
            parent = np.searchsorted(above, grams >> 8) + 1 if k else np.ones(len(grams), int)
            known = above[np.minimum(parent - 1, len(above) - 1)] == grams >> 8 if k else np.ones(len(grams), bool)
            table[(parent * 256 + (grams & 255))[known]] = np.flatnonzero(known) + 1
            self.next.append(table)
            above = grams

    def code_lengths(self, texts: list[str]) -> np.ndarray:
        """Bits by text and language."""
        data, starts = byte_grams(texts, self.order)
        ids = [self.next[0][256 + data.astype(np.int32)]]
        for table in self.next[1:]:
            longer = np.zeros(len(data), np.int32)
            longer[1:] = table[ids[-1][:-1] * 256 + data[1:]]
            ids.append(longer)
        cost = self.bits[-1][ids[-1]]
        missing = np.flatnonzero(ids[-1] == 0)
        for k in range(self.order - 1, -1, -1):
            missing = missing[missing > k]
            cost[missing] += self.escape[k][ids[k][missing - 1]] + self.bits[k][ids[k][missing]]
            missing = missing[ids[k][missing] == 0]
        cost[missing] += self.root_escape + 8
        for k in range(self.order):
            cost[starts + k] = 0  # the zero bytes before each text
        return np.add.reduceat(cost, starts, axis=0, dtype=np.float64) if len(starts) else np.zeros((0, len(self.languages)))


def learn_languages(labelled: DataFrame, order: int = 3, texts_per_language: int = 1000) -> ContextTrees:
    """Context trees from whole texts of ``labelled`` (doc_id, text, lang).

    The statistics come from at most ``texts_per_language`` texts of each language,
    those with the smallest hash of doc_id; rows with a null text or lang take no part.
    """
    known = labelled.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.select("doc_id", "lang").withColumn("_rank", F.row_number().over(by_hash)).filter(F.col("_rank") <= texts_per_language)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches):
            langs = np.array(batch.column(1).to_pylist(), dtype=object)
            for lang in sorted(set(langs)):
                data, starts = byte_grams([t for t, x in zip(texts, langs) if x == lang], order)
                grams = np.zeros(len(data), np.int64)
                for k in range(order + 1):
                    grams[order:] |= data[order - k : len(data) - k].astype(np.int64) << 8 * k
                real = np.ones(len(data), bool)
                for k in range(order):
                    real[starts + k] = False
                keys, n = np.unique(grams[real], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys), pa.string()), pa.array(keys), pa.array(n)], ["lang", "gram", "n"])

    sample = known.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi").select("text", "lang")
    counts = sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    return ContextTrees.from_counts(pd.DataFrame([tuple(r) for r in counts.collect()], columns=["lang", "gram", "n"]), order)


def identify_languages(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """Adds lang_pred and score to every row of ``docs``, from the whole of its column ``text``.

    ``und`` with score 0 is predicted where the text is null or has no letter, and for
    every text if no language was learned.  The score is the language's share of the probability
    that all languages give the text.  Other columns are kept; those named lang_pred or score are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)
    kept = docs.drop("lang_pred", "score")
    columns = [f"_c{k}" for k in range(len(kept.columns))]

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = shared.value.scorer()
        for batch, texts in text_batches(batches, 1_000_000):
            letters = batch.column(batch.schema.get_field_index("_letters")).to_pylist()
            bits = scorer.code_lengths(texts) if scorer.languages else np.zeros((len(texts), 1))
            best = bits.argmin(axis=1)
            share = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
            sure = [bool(x and scorer.languages) for x in letters]
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[: len(columns)],
                    pa.array([scorer.languages[b] if s else UNDETERMINED for b, s in zip(best, sure)], pa.string()),
                    pa.array([float(x) if s else 0.0 for x, s in zip(share, sure)], pa.float64()),
                ],
                [*columns, "lang_pred", "score"],
            )

    fields = [f"{c} {f.dataType.simpleString()}" for c, f in zip(columns, kept.schema)]
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("_letters")
    numbered = kept.select(*(kept[c].alias(n) for c, n in zip(kept.columns, columns)), has_letter, "text")
    return numbered.mapInArrow(predict, ", ".join([*fields, "lang_pred string", "score double"])).toDF(*kept.columns, "lang_pred", "score")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of them (held_out: the rest)."""
    docs = documents(spark, base_dir).withColumn("held_out", id_remainder("doc_id", 4) == 2)
    trees = learn_languages(docs.filter(~F.col("held_out")))
    return identify_languages(docs.select("doc_id", "held_out", "text"), trees).select("doc_id", "held_out", "lang_pred", "score")
