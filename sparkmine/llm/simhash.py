"""SimHash fingerprints of whole texts and groups of near-duplicates, by covering hashing.

Two fingerprints that differ in at most r bits are sure to agree under one of
2^(r+1) - 1 structured masks.  Give every bit position a vector of r + 1 bits; mask v
keeps the positions whose vector has an odd inner product with v.  The vectors of r
differing positions do not span the space, so some v is orthogonal to all of them,
and its mask hides them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmine.llm.common import documents, saved, text_batches
from sparkmine.operators.graph import connected_components

BITS = 64
SEED = 42


def simhash(text: str, shingle_words: int) -> int:
    """The fingerprint of a text: a bit is 1 where more than half of the shingles' hashes have it.

    Letters A-Z are lower-cased and words split at ASCII white space.  Fewer words than a
    shingle holds make one shingle, and a text without words has fingerprint 0.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    last = ends[min(shingle_words, len(words)) - 1 :].tolist()
    first = [0, *(ends[: len(last) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(first, last)], dtype="<u8")
    ones = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 65_536):
        ones += np.unpackbits(hashes[part : part + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, fingerprint as a signed long) of every row; a null text counts as empty."""

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches):
            values = np.array([simhash(t, shingle_words) for t in texts], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(compute, "doc_id long, fingerprint long")


def covering_masks(radius: int) -> list[int]:
    """Masks of which one hides any given ``radius`` bit positions, as signed 64-bit integers."""
    size = 1 << (radius + 1)
    vectors = [1 + k % (size - 1) for k in range(BITS)]
    masks = [sum(1 << k for k, v in enumerate(vectors) if (v & m).bit_count() & 1) for m in range(1, size)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def spanning_links(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """A link from the first value of each group, connected within ``radius`` bits, to each other value of it."""
    links: list[tuple[int, int]] = []
    unseen = values
    while len(unseen):
        first, unseen = unseen[0], unseen[1:]
        queue = [first]
        while queue and len(unseen):
            value = queue.pop()
            near = np.bitwise_count(unseen ^ value) <= radius
            if near.any():
                queue.extend(found := unseen[near])
                links += [(first, f) for f in found]
                unseen = unseen[~near]
    return links


def as_stars(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links (src, dst) that connect what the links of a batch connect: from the smallest value of each group to the others."""
    for links in batches:
        values, ends = np.unique(links[["src", "dst"]].to_numpy(), return_inverse=True)
        src, dst = ends.reshape(-1, 2).T
        label, before = np.arange(len(values)), None
        while before is None or (label != before).any():
            before = label.copy()
            smallest = np.minimum(label[src], label[dst])
            np.minimum.at(label, src, smallest)
            np.minimum.at(label, dst, smallest)
            label = label[label]
        others = label != np.arange(len(values))
        yield pd.DataFrame({"src": values[label[others]], "dst": values[others]})


def near_links(distinct: DataFrame, radius: int, block: int = 20_000) -> DataFrame:
    """(src, dst): links between different fingerprints (column fingerprint, unique) of one group.

    They connect exactly what links within ``radius`` bits connect, with few links for large groups.  Fingerprints
    that agree under a mask are compared in one task; where more than ``block`` agree, they are
    dealt into blocks, and each pair of blocks is a task's work.
    """
    masks = F.array(*(F.lit(m) for m in covering_masks(radius)))
    keyed = distinct.select("fingerprint", F.posexplode(masks).alias("mask", "bits")).select("mask", F.col("fingerprint").bitwiseAND(F.col("bits")).alias("key"), "fingerprint")
    sharing = saved(keyed.withColumn("n", F.count("*").over(Window.partitionBy("mask", "key"))).filter(F.col("n") > 1))
    blocks = F.ceil(F.col("n") / block).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), blocks).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.struct(F.least(own, other).alias("a"), F.greatest(own, other).alias("b")))
    dealt = sharing.select("mask", "key", F.explode(pairs).alias("pair"), "fingerprint").select("mask", "key", "pair.a", "pair.b", "fingerprint")
    group = ["mask", "key", "a", "b"]

    def link(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def linked(rows: pd.DataFrame) -> pd.DataFrame:
            values = rows["fingerprint"].to_numpy().view(np.uint64)
            keys = rows[group].to_numpy()
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            links = [x for part in np.split(values, cuts) for x in spanning_links(part, radius)]
            return pd.DataFrame(np.array(links, dtype=np.uint64).reshape(-1, 2).view(np.int64), columns=["src", "dst"])

        held: list[pd.DataFrame] = []  # the last group so far, which the next batch may continue
        for rows in batches:
            if not len(rows):
                continue
            last = (rows[group].to_numpy() == rows[group].to_numpy()[-1]).all(axis=1)
            start = int(len(rows) - last[::-1].argmin()) if not last.all() else 0
            if start or (held and (held[-1][group].to_numpy()[-1] != rows[group].to_numpy()[-1]).any()):
                yield linked(pd.concat([*held, rows.iloc[:start]], ignore_index=True))
                held = []
            held.append(rows.iloc[start:])
        if held:
            yield linked(pd.concat(held, ignore_index=True))

    links = dealt.repartition(*group).sortWithinPartitions(*group, "fingerprint").mapInPandas(link, "src long, dst long")
    # a fingerprint has up to one link for each mask; seen together, nearly all of them lead to the same smallest value
    return links.repartition("dst").mapInPandas(as_stars, "src long, dst long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id reachable over fingerprints that differ in at most ``radius`` bits.
    Equal fingerprints are one node, so large groups of copies cost no more than
    one document.  Null, empty and blank texts share fingerprint 0.  Other columns are ignored.
    """
    prints = saved(fingerprints(docs, shingle_words))
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    links = saved(near_links(distinct.select("fingerprint"), radius))
    nodes = links.select(F.col("src").alias("id")).union(links.select("dst")).distinct()
    group = F.coalesce("component", "fingerprint").alias("group")
    grouped = distinct.join(connected_components(nodes, links), F.col("fingerprint") == F.col("id"), "left").select("fingerprint", "first", group)
    smallest = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    return prints.join(grouped.join(smallest, "group").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: shingles of 4 words, at most 4 differing bits."""
    return near_duplicates(documents(spark, base_dir), shingle_words=4, radius=4).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
