"""Collocations: phrases whose words stand together far more often than apart.

Counts of all frequent phrases are kept as two sorted streams.  In prefix order a phrase comes
right after its beginnings and before its extensions to the right; in suffix order, where words are
compared from the last to the first, the same holds for its endings and extensions to the left.  One pass over each stream
thus gives the counts of all parts and extensions of a phrase without looking any up, and a merge
join of the two brings together what a phrase's score needs.

A phrase can only be frequent if all pairs of neighbouring words in it are, so pairs are counted first and longer
phrases only where each pair passes a filter of fixed size, which lets every frequent pair pass.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmine.llm.common import documents, stored, text_batches

#: Bytes as phrases see them: A to Z in lower case, tabs as spaces, and a line feed for every mark that ends a piece.
FOLDED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9)
WORD = re.compile(rb"[^ \n]+|\n")
COUNTS = "lang string, phrase string, n long"
FILTER_BITS = 26


def place(lang: str, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The bit of the filter that stands for a pair of words, given by their hashes."""
    mixed = (first * np.uint64(0x9E3779B97F4A7C15) + second) * np.uint64(0xC2B2AE3D27D4EB4F) + np.uint64(xxhash.xxh3_64_intdigest(lang))
    return ((mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def word_hashes(words: Iterable[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(w) for w in words], np.uint64)


class Words:
    """Texts as numbered words, until they are counted."""

    def __init__(self) -> None:
        self.numbers: dict[bytes, int] = defaultdict(count().__next__)
        self.numbers[b"\n"]
        self.texts: dict[str, list[np.ndarray]] = defaultdict(list)
        self.size = 0

    def add(self, lang: str, text: str) -> None:
        words = WORD.findall(text.encode().translate(FOLDED))
        words.append(b"\n")
        self.texts[lang].append(np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words)))
        self.size += len(words)

    def phrases(self, lengths: range, pairs: np.ndarray | None) -> Iterator[pa.RecordBatch]:
        """Occurrences of each phrase (0 words: of any word), without those with a pair of words that ``pairs`` lacks."""
        words, hashes = pa.array(list(self.numbers), pa.binary()), word_hashes(self.numbers) if pairs is not None else None
        for lang, texts in self.texts.items():
            ids = np.concatenate(texts)
            joined = (ids[:-1] > 0) & (ids[1:] > 0)
            if pairs is not None:
                at = np.flatnonzero(joined)
                bits = place(lang, hashes[ids[at]], hashes[ids[at + 1]])
                joined[at] = pairs[bits >> 3] >> (bits & 7).astype(np.uint8) & 1
            starts = np.flatnonzero(ids > 0)
            if 0 in lengths:
                yield self.batch(lang, pa.array([""]), np.array([len(starts)]))
            for k in range(lengths.start - 1):
                starts = starts[joined[starts + k]]
            # a phrase is numbered by its beginning without the last word, and that word
            codes = ids.astype(np.int64)
            for length in range(1, lengths.stop):
                if length > 1:
                    starts = starts[joined[starts + length - 2]]
                    codes[starts] = codes[starts] * len(words) + ids[starts + length - 1]
                _, code, n = np.unique(codes[starts], return_inverse=True, return_counts=True)
                codes[starts] = code
                if length in lengths and len(n):
                    example = np.empty(len(n), np.int64)
                    example[code] = starts
                    for first in range(0, len(n), 100_000):
                        part = example[first : first + 100_000]
                        found = (words.take(pa.array(ids[part + k])) for k in range(length))
                        yield self.batch(lang, pc.binary_join_element_wise(*found, b" "), n[first : first + 100_000])

    @staticmethod
    def batch(lang: str, phrases: pa.Array, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([lang]).take(pa.array(np.zeros(len(n), np.int32))), phrases.cast(pa.string()), pa.array(n.astype(np.int64))], ["lang", "phrase", "n"])


def phrase_counts(docs: DataFrame, lengths: range, pairs: np.ndarray | None = None, words_at_once: int = 1_000_000) -> DataFrame:
    """(lang, phrase, n) over whole texts; see Words.phrases()."""
    shared = docs.sparkSession.sparkContext.broadcast(pairs)

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words()
        for batch, texts in text_batches(batches):
            for lang, text in zip(batch.column(0).to_pylist(), texts):
                words.add(lang, text)
                if words.size > words_at_once:
                    yield from words.phrases(lengths, shared.value)
                    words = Words()
        yield from words.phrases(lengths, shared.value)

    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(counted, COUNTS)
    return rows.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def pair_filter(pairs: DataFrame) -> np.ndarray:
    """Bits, 8 MB for any number of pairs of words (lang, phrase), in which each of them is set."""

    def places(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [int(place(lang, *word_hashes(phrase.encode().split(b" "))[:, None])[0]) for lang, phrase in zip(*(c.to_pylist() for c in batch.columns))]
            yield pa.RecordBatch.from_arrays([pa.array(bits, pa.int64())], ["bit"])

    # each row has 32 bits, so at most 2 million rows come back
    set_bits = pairs.select("lang", "phrase").mapInArrow(places, "bit long").groupBy(F.shiftright("bit", 5).alias("at"))
    rows = set_bits.agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.col("bit") % 32).cast("int"))).alias("bits")).toArrow()
    found = np.zeros(2 ** (FILTER_BITS - 5), "<u4")
    found[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return found.view(np.uint8)


def in_order(counts: DataFrame, words: Column, parts: str, extended: str) -> DataFrame:
    """``counts`` in the order of ``words``, with the counts of each phrase's shorter beginnings in
    that order as ``parts``, and the largest count of a phrase with one more word as ``extended``."""

    def walk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lang, open_phrases = None, []

        def closed(depth: int) -> Iterator[tuple]:
            while len(open_phrases) > depth:
                phrase, _, n, more = open_phrases.pop()
                yield lang, phrase, [p[2] for p in open_phrases], more

        for batch in batches:
            rows = []
            for new_lang, phrase, words, n in zip(*(c.to_pylist() for c in batch.columns)):
                depth = 0
                while new_lang == lang and depth < min(len(words) - 1, len(open_phrases)) and open_phrases[depth][1] == words[depth]:
                    depth += 1
                rows += closed(depth)
                lang = new_lang
                if open_phrases:
                    open_phrases[-1][3] = max(n, open_phrases[-1][3])
                open_phrases.append([phrase, words[-1], n, 0])
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in closed(0)], schema)

    schema = pa.schema([("lang", pa.string()), ("phrase", pa.string()), (parts, pa.list_(pa.int64())), (extended, pa.int64())])
    rows = counts.select("lang", "phrase", words.alias("words"), "n")
    ordered = rows.repartitionByRange("lang", F.col("words")[0]).sortWithinPartitions("lang", "words")
    return ordered.mapInArrow(walk, f"lang string, phrase string, {parts} array<long>, {extended} long")


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, covered_percent: int = 100) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language by score, then count, then phrase.

    Phrases are 2 to ``longest`` words in a row that occur ``a`` times, ``least`` or more, between marks of punctuation and line ends.  Cut in two
    parts that occur l and r times, a phrase scores 1000 * a * n / (l * r) of its language's n words, rounded
    down, at the cut where that is least (ties: the first).  Left out are phrases inside a longer one that
    occurs at least ``covered_percent`` per cent as often.  Null texts are empty, a null language is "und", and repeated
    rows count each.
    """
    short = phrase_counts(docs, range(0, 3))
    short = stored(short.filter((F.col("n") >= least) | (F.col("phrase") == "")))
    frequent = short.filter(F.col("phrase") != "")
    if longest > 2:
        pairs = pair_filter(frequent.filter(F.col("phrase").contains(" ")))
        frequent = stored(frequent.union(phrase_counts(docs, range(3, longest + 1), pairs).filter(F.col("n") >= least)))
    words = F.split("phrase", " ")
    left, right = in_order(frequent, words, "lefts", "more_right"), in_order(frequent, F.reverse(words), "rights", "more_left")
    both = frequent.filter(F.col("phrase").contains(" ")).withColumnRenamed("n", "a").hint("merge").join(left, ["lang", "phrase"]).join(right.hint("merge"), ["lang", "phrase"])
    apart = both.filter(F.greatest("more_left", "more_right") * F.lit(100) < F.col("a") * covered_percent)
    totals = short.filter(F.col("phrase") == "").select("lang", "n")

    def score(l: Column, r: Column) -> Column:
        a, n, l, r = (c.cast("decimal(18,0)") for c in (F.col("a"), F.col("n"), l, r))
        return F.call_function("div", a * 1000 * n, l * r)

    scored = apart.join(totals, "lang").withColumn("rights", F.reverse("rights")).withColumn("scores", F.zip_with("lefts", "rights", score))
    cut = (F.array_position("scores", F.col("score")) - 1).cast("int")
    best = scored.withColumn("score", F.array_min("scores")).withColumn("l", F.get("lefts", cut)).withColumn("r", F.get("rights", cut))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    ranked = best.withColumn("rank", rank).filter(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language in the table ``documents``."""
    return collocations(documents(spark, base_dir))
