"""Passages of benchmark items in documents.

For every item the whole text is searched with windows of the item's length in
words, or as a whole if it is shorter.  A window's SimHash must lie within a radius of an item's; an index over
blocks of bits finds all such items, since not every block can differ in many bits.
What it finds counts only if the multisets of word shingles are similar enough.
Windows without enough shingles of any item cannot be, and get no fingerprint.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm.common import documents, text_batches

WORD = re.compile(r"[^\W_]+")
BITS = 64
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(text: str, shingle_words: int) -> np.ndarray:
    """A 64-bit hash of every run of ``shingle_words`` words, lower-cased and without punctuation."""
    words = WORD.findall(text.lower())
    if len(words) < shingle_words:
        return np.zeros(0, np.uint64)
    single = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    n = len(words) - shingle_words + 1
    mixed = single[:n].copy()
    for k in range(1, shingle_words):
        mixed = mixed * FACTOR + single[k : k + n]
    mixed ^= mixed >> np.uint64(32)
    mixed *= FACTOR
    return mixed ^ (mixed >> np.uint64(29))


def fingerprint(hashes: np.ndarray) -> int:
    """A bit is 1 where more than half of the hashes have it."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(2 * bits.sum(axis=0) > len(hashes), bitorder="little").view(np.uint64)[0])


class BlockIndex:
    """Finds all fingerprints within ``radius`` bits.

    With b blocks, one of them differs in at most radius // b bits, so an item
    is listed under each value its blocks take with that many bits flipped.
    """

    def __init__(self, prints: list[int], radius: int, blocks: int = 10):
        self.prints, self.radius = np.array(prints, dtype=np.uint64), radius
        edges = [BITS * k // blocks for k in range(blocks + 1)]
        self.blocks = [(a, (1 << (b - a)) - 1) for a, b in zip(edges, edges[1:])]
        self.lists: list[dict[int, list[int]]] = [{} for _ in self.blocks]
        for item, value in enumerate(prints):
            for lists, (shift, mask) in zip(self.lists, self.blocks):
                near = {(value >> shift) & mask}
                for _ in range(radius // blocks):
                    near |= {v ^ (1 << bit) for v in near for bit in range(mask.bit_length())}
                for v in near:
                    lists.setdefault(v, []).append(item)

    def within(self, value: int) -> list[int]:
        found = {i for lists, (shift, mask) in zip(self.lists, self.blocks) for i in lists.get((value >> shift) & mask, ())}
        at = np.array(sorted(found), dtype=int)
        return at[np.bitwise_count(self.prints[at] ^ np.uint64(value)) <= self.radius].tolist()


class ItemMatcher:
    """Looks for a set of benchmark items (item_id, text) in texts."""

    def __init__(self, items: list[tuple[int, str]], shingle_words: int, similarity: float, radius: int):
        self.shingle_words, self.similarity = shingle_words, similarity
        by_size: dict[int, list[tuple[int, np.ndarray]]] = {}
        for item_id, text in items:
            if len(hashes := shingle_hashes(text or "", shingle_words)):
                by_size.setdefault(len(hashes), []).append((item_id, hashes))
        self.sizes = {n: ([(i, Counter(h.tolist())) for i, h in own], BlockIndex([fingerprint(h) for _, h in own], radius), np.unique(np.concatenate([h for _, h in own]))) for n, own in by_size.items()}
        known = [h for own in by_size.values() for _, h in own]
        self.known = np.unique(np.concatenate(known)) if known else np.zeros(0, np.uint64)
        self.mask = np.uint64((1 << max(16, 8 + len(self.known).bit_length())) - 1)
        self.maybe = np.zeros(int(self.mask) + 1, bool)
        self.maybe[self.known & self.mask] = True

    @staticmethod
    def among(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Which hashes are in ``known``, which ascends."""
        return known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes if len(known) else np.zeros(len(hashes), bool)

    def matches(self, text: str) -> dict[int, tuple[float, int]]:
        """item_id: (similarity, first word) of each item's best window."""
        hashes = shingle_hashes(text, self.shingle_words)
        places = np.flatnonzero(self.maybe[hashes & self.mask])
        places = places[self.among(self.known, hashes[places])]
        best: dict[int, tuple[float, int]] = {}
        if not len(places):
            return best
        for n, (items, index, own) in self.sizes.items():
            hits = places[self.among(own, hashes[places])]
            if len(hits) < self.similarity * n:
                continue
            size = min(n, len(hashes))
            before = np.zeros(len(hashes) + 1, int)
            before[hits + 1] = 1
            before = before.cumsum()
            for start in np.flatnonzero(before[size:] - before[:-size] >= self.similarity * n).tolist():
                window = hashes[start : start + size]
                if not (near := index.within(fingerprint(window))):
                    continue
                counts = Counter(window.tolist())
                for item_id, item in (items[k] for k in near):
                    common = (counts & item).total()
                    share = common / (size + n - common)
                    if share >= self.similarity and share > best.get(item_id, (0.0, 0))[0]:
                        best[item_id] = share, start
        return best


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, similarity: float = 0.8, radius: int = 19, items_per_pass: int = 20_000
) -> DataFrame:
    """(doc_id, item_id, similarity, first_word): items of ``benchmark`` (item_id, text) found in ``docs`` (doc_id, text).

    One row per document and item, for its most similar window, the first of equals.
    Similarity is the shared share of both multisets of shingles.  Null and empty
    texts match nothing, nor do items with fewer than ``shingle_words`` words.
    Tasks hold ``items_per_pass`` items at a time; more items take more passes.  A window as similar as asked
    whose fingerprint still lies outside the radius is missed; at 19 bits that is about one in a thousand at the limit.
    """
    items = benchmark.select("item_id", "text")
    passes = max(1, -(-items.count() // items_per_pass))

    def search(part: int) -> DataFrame:
        own = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == part) if passes > 1 else items
        matcher = docs.sparkSession.sparkContext.broadcast(ItemMatcher([tuple(r) for r in own.collect()], shingle_words, similarity, radius))

        def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            look = matcher.value.matches
            for batch, texts in text_batches(batches):
                rows = [(d, i, s, w) for d, t in zip(batch.column(0).to_pylist(), texts) for i, (s, w) in sorted(look(t).items())]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["doc_id", "item_id", "similarity", "first_word"])

        return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, item_id long, similarity double, first_word long")

    return reduce(DataFrame.union, [search(part) for part in range(passes)])


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items found in all documents."""
    return find_contamination(documents(spark, base_dir), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
