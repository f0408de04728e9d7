"""Toxicity scores from a factorization machine over hashed terms.

A document is the set of its terms: lower-case words and the beginnings of longer
words, which inflected forms share, each known by a 64-bit hash.  The score is
logistic in a weight per term plus an inner product of two short vectors per pair
of terms, so that terms harmless alone can count together.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm.common import documents, id_remainder, saved, text_batches

WORD = re.compile(r"[^\W_]+")
BEGINNING = 5


def hashed_terms(text: str) -> np.ndarray:
    """Distinct term hashes of a whole text."""
    words = set(WORD.findall(text.lower()))
    terms = words | {w[:BEGINNING] + "*" for w in words if len(w) > BEGINNING}
    return np.fromiter((xxhash.xxh3_64_intdigest(t) >> 1 for t in terms), np.int64, len(terms))


class FactorizationMachine:
    """Logistic factorization machine over the presence of ``terms`` (ascending hashes)."""

    def __init__(self, terms: np.ndarray, factors: int = 8, seed: int = 7):
        self.terms = np.asarray(terms, dtype=np.int64)
        self.bias = 0.0
        self.weight = np.zeros(len(terms), np.float32)
        self.factor = np.random.default_rng(seed).normal(0, 0.01, (len(terms), factors)).astype(np.float32)

    def present(self, hashes: np.ndarray) -> np.ndarray:
        """Which of the terms a document's hashes hold, as positions."""
        if not len(self.terms):
            return np.zeros(0, int)
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        return at[self.terms[at] == hashes]

    def margins(self, x: np.ndarray) -> np.ndarray:
        """Log-odds for rows of 0 and 1 by term."""
        return self.bias + x @ self.weight + 0.5 * ((x @ self.factor) ** 2 - x @ self.factor**2).sum(axis=1)

    def probability(self, hashes: np.ndarray) -> float:
        at = self.present(hashes)
        sums = self.factor[at].sum(axis=0)
        margin = self.bias + self.weight[at].sum() + 0.5 * float((sums**2 - (self.factor[at] ** 2).sum(axis=0)).sum())
        return float(1 / (1 + np.exp(-np.clip(margin, -50, 50))))

    def fit(self, rows: list[np.ndarray], labels: np.ndarray, epochs: int = 30, batch: int = 512, rate: float = 0.02, prior: float = 10.0) -> "FactorizationMachine":
        """Adam on the log-loss, for at least 400 steps.  ``rows``: positions of the present terms.

        ``prior`` pulls weights to zero, the less the more rows there are.
        """
        rng = np.random.default_rng(11)
        state = [np.zeros_like(p) for p in (self.weight, self.factor) for _ in range(2)]
        decay = prior / max(1, len(rows))
        share = np.clip(labels.mean(), 0.001, 0.999) if len(labels) else 0.5
        self.bias, step = float(np.log(share / (1 - share))), 0
        for _ in range(max(epochs, 400 * batch // max(1, len(rows))) if rows else 0):
            order = rng.permutation(len(rows))
            for first in range(0, len(rows), batch):
                chosen = order[first : first + batch]
                x = np.zeros((len(chosen), len(self.terms)), np.float32)
                for k, r in enumerate(chosen):
                    x[k, rows[r]] = 1
                error = (1 / (1 + np.exp(-np.clip(self.margins(x), -50, 50))) - labels[chosen]).astype(np.float32) / len(chosen)
                by_term = x.T @ error
                slopes = by_term + decay * self.weight, x.T @ (error[:, None] * (x @ self.factor)) - by_term[:, None] * self.factor + decay * self.factor
                step += 1
                self.bias -= rate * float(error.sum())
                for k, (value, slope) in enumerate(zip((self.weight, self.factor), slopes)):
                    mean, square = state[2 * k], state[2 * k + 1]
                    mean += 0.1 * (slope - mean)
                    square += 0.001 * (slope**2 - square)
                    value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        return self


def learn_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, max_terms: int = 8192, min_documents: int = 5) -> FactorizationMachine:
    """Fits the machine on whole texts of ``docs`` (doc_id, text) marked in ``labels`` (doc_id, toxic 0 or 1).

    At most ``max_rows`` labelled rows are used, those with the smallest hash of
    doc_id.  Terms are those in ``min_documents`` of their texts or more; of more than ``max_terms``, those whose presence depends
    most on the label (chi-squared).  The order in which rows arrive does not matter.  Repeated or contradictory labels count each.
    """
    chosen = labels.filter(F.col("toxic").isin(0, 1)).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)

    def terms_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches):
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array([hashed_terms(t) for t in texts], pa.list_(pa.int64()))], ["toxic", "terms"])

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("toxic").cast("long").alias("toxic"))
    sample = saved(rows.mapInArrow(terms_of, "toxic long, terms array<long>"))
    n, positive = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < positive < n:
        machine = FactorizationMachine(np.zeros(0, np.int64))
        return machine.fit([], np.full(1, positive / n if n else 0.0))
    expected = F.col("df") * (positive / n)
    counts = sample.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"), F.sum("toxic").alias("hits"))
    ranked = counts.filter(F.col("df").between(min_documents, n - 1)).withColumn(
        "chi2", (F.col("hits") - expected) ** 2 / (expected * (1 - positive / n) * (1 - F.col("df") / n))
    )
    terms = np.array(sorted(r.term for r in ranked.orderBy(F.desc("chi2"), "term").limit(max_terms).select("term").collect()), dtype=np.int64)
    machine = FactorizationMachine(terms)

    def positions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [machine.present(np.array(t, np.int64)).astype(np.int32) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int32()))], ["toxic", "at"])

    data = sample.mapInArrow(positions, "toxic long, at array<int>").toPandas()
    ordered = sorted(((np.array(at, np.int32), toxic) for at, toxic in zip(data["at"], data["toxic"])), key=lambda row: (xxhash.xxh3_64_intdigest(row[0].tobytes()), row[1]))
    return machine.fit([at for at, _ in ordered], np.array([toxic for _, toxic in ordered], np.float32))


def score_toxicity(docs: DataFrame, machine: FactorizationMachine) -> DataFrame:
    """(doc_id, score): the probability that each whole text of ``docs`` is toxic.

    Null and empty texts get the score of a text without terms.  Only doc_id and
    text are read; repeated rows are scored each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch, texts in text_batches(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([model.probability(hashed_terms(t)) for t in texts], pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones (held_out: the rest)."""
    docs, labels = documents(spark, base_dir), spark.read.parquet(f"{base_dir}/labels.parquet")
    machine = learn_toxicity(docs, labels.filter(id_remainder("doc_id", 5) != 0))
    return score_toxicity(docs, machine).select(
        "doc_id", (id_remainder("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
