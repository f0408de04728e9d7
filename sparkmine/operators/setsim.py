"""Exact set-similarity search: every pair of sets with Jaccard ≥ t.

Candidate pairs come from prefix filtering (Chaudhuri, Ganti and Kaushik,
ICDE 2006; Bayardo, Ma and Srikant, WWW 2007): order tokens by ascending
document frequency; a set of size n keeps its first n − ⌈t·n⌉ + 1 tokens as
its prefix; any two sets with Jaccard ≥ t share a prefix token.  For the smaller
of the two, the first n − ⌈2t·n/(1 + t)⌉ + 1 tokens do.  Candidates
meet on prefix tokens, are cut by the size bound n_small ≥ t·n_large and by
a bitmap filter (Sandes, Teodoro and Melo, Information Systems 2020), and
are then verified exactly, so the result is exact with no cap on partners.

Any order of tokens will do as long as all sets keep to it.  So frequencies are
counted in a table of fixed size, in which rare tokens may share a place; every
task has it, and a set finds its prefix without being moved.  Tokens meet by
their 64-bit hash: two that share one make a candidate more, never one less.

The bitmap filter gives each set a sketch: each shingle flips one bit of it.
Two sets' sketches differ in at most as many bits as the sets do in shingles,
and sets of sizes a and b with Jaccard ≥ t differ in at most
(a + b)·(1 − t)/(1 + t) shingles.

Groups of identical sets (exact copies) are collapsed to one representative
before the search, so a set copied many times costs one candidate set, not
a square number of pairs; the copies are expanded only in the output.
Thresholds are compared in integer arithmetic on the fraction t = num/den.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmine.operators.pairs import pairs_within
from sparkmine.operators.similarity import ranges
from sparkmine.session import checkpoint_root, work_path
from sparkmine.sources.sinks import write_table

# 512 bits tell unlike sets of up to about 1000 shingles apart.
SKETCH_WORDS = 8
# Places of the tables of fixed size in which tokens and sets are counted or marked.
PLACES = 1 << 20


def _fraction(threshold: float | Fraction) -> tuple[int, int]:
    t = Fraction(str(threshold)) if not isinstance(threshold, Fraction) else threshold
    if not 0 < t <= 1:
        raise ValueError("threshold must lie in (0, 1]")
    return t.numerator, t.denominator


def collapse_identical_sets(shingles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Group documents by identical shingle set.

    Returns ``members`` (set_id, doc_id) and ``sets`` (set_id, shingles array,
    n).  set_id is the smallest doc_id with that set.  The grouping
    aggregates map-side, so a set held by a third of all documents still
    reaches the reducer as one partial row per task.  Both outputs feed
    several joins downstream, so they are stored once, the sets as a table, in which
    words take little room.  Documents find their set by its SHA-256 digest.
    """
    spark = shingles.sparkSession
    per_doc = shingles.groupBy("doc_id").agg(F.sort_array(F.collect_list("shingle")).alias("shingles"))
    digest = F.unhex(F.sha2(F.to_json("shingles"), 256))
    per_doc = spark.read.parquet(write_table(per_doc.withColumn("digest", digest), work_path(spark, "document_sets")))
    groups = per_doc.groupBy("digest", "shingles").agg(F.min("doc_id").alias("set_id"))
    groups = spark.read.parquet(write_table(groups, work_path(spark, "distinct_sets")))
    members = per_doc.select("doc_id", "digest").join(groups.select("digest", "set_id"), "digest").select("set_id", "doc_id").checkpoint(eager=True)
    return members, groups.select("set_id", "shingles", F.size("shingles").cast("long").alias("n"))


def place(value: Column | str) -> Column:
    """Where a token or a set is counted or marked in a table of fixed size."""
    return F.pmod(F.xxhash64(value), F.lit(PLACES))


def counts_by_place(places: DataFrame) -> np.ndarray:
    """How often each place occurs in the only column, for any number of rows 8 MB."""
    found = places.toDF("place").groupBy("place").agg(F.count(F.lit(1)).alias("n")).toArrow()
    counts = np.zeros(PLACES, np.int64)
    counts[found["place"].to_numpy()] = found["n"].to_numpy()
    return counts


def prefix_tokens(sizes: np.ndarray, keys: np.ndarray, counts: np.ndarray, num: int, den: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The prefix tokens of sets whose token hashes follow each other in ``keys``: set, hash, and if it also is in the shorter prefix."""
    row = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((keys, counts[keys & (PLACES - 1)], row))
    position = np.arange(len(keys)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    left = sizes - position_of_share(sizes, num, den)
    kept = position <= left[row]
    short = position <= (sizes - position_of_share(sizes, 2 * num, num + den))[row]
    return row[kept], keys[order][kept], short[kept]


def position_of_share(sizes: np.ndarray, num: int, den: int) -> np.ndarray:
    """⌈size·num/den⌉"""
    return -(-sizes * num // den)


def parity_sketches(sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The sketch of each set as 64-bit words: a bit is 1 if an odd number of the set's tokens hash to it."""
    bits = 64 * SKETCH_WORDS
    at = np.repeat(np.arange(len(sizes)) * bits, sizes) + (keys >> 32 & (bits - 1))
    odd = np.bincount(at, minlength=len(sizes) * bits).astype(np.uint8) & 1
    return np.packbits(odd).view(np.int64).reshape(len(sizes), SKETCH_WORDS)


def alike_in_cells(table: pa.Table, num: int, den: int, pairs_at_once: int = 500_000) -> pa.Table:
    """Pairs of sets that meet in a cell, fit in size, and whose sketches differ in no more bits than their sets may in shingles."""
    cell, n, ids, short = (table[c].to_numpy() for c in ("cell", "n", "set_id", "short"))
    order = np.lexsort((ids, n, cell))
    cell, n, ids, short = np.unique(cell, return_inverse=True)[1][order], n[order], ids[order], short[order]
    words = [table[f"w{i}"].to_numpy()[order].view(np.uint64) for i in range(SKETCH_WORDS)]
    # The partners of a set are larger and stand behind it, as far as sizes fit.
    left = np.flatnonzero(short)
    ends = np.searchsorted(cell << 32 | n, cell[left] << 32 | n[left] * den // num, side="right")
    total = np.cumsum(ends - left - 1)
    found = [np.zeros((2, 0), np.int64)]
    cuts = np.searchsorted(total, np.arange(0, total[-1] if len(total) else 0, pairs_at_once), side="right")
    for first, last in zip(cuts, [*cuts[1:], len(left)]):
        mine, until = left[first:last], ends[first:last]
        a, b = np.repeat(mine, until - mine - 1), ranges(mine + 1, until)
        most, differing = (n[a] + n[b]) * (den - num) // (den + num), np.zeros(len(a), np.int64)
        for word in words:
            differing += np.bitwise_count(word[a] ^ word[b])
            close = differing <= most
            a, b, most, differing = a[close], b[close], most[close], differing[close]
        found.append(np.sort([ids[a], ids[b]], axis=0))
    a, b = np.concatenate(found, axis=1)
    return pa.table({"set_a": a, "set_b": b})


def candidate_set_pairs(sets: DataFrame, threshold: float | Fraction, block_rows: int = 1000) -> DataFrame:
    """(set_a, set_b): all pairs with Jaccard ≥ threshold, and a few more.

    Sets are not moved.  Each sends its sketch to its prefix tokens, where pairs meet and are tested, so only those that pass go on.
    A token of c prefixes is cut into b = ⌈c / block_rows⌉ blocks, and every two of them meet in a cell of their own.
    """
    num, den = _fraction(threshold)
    context = sets.sparkSession.sparkContext
    counts = context.broadcast(counts_by_place(sets.select(F.explode("shingles").alias("s")).select(place("s"))))
    hashed = sets.select("set_id", F.transform("shingles", lambda s: F.xxhash64(s)).alias("keys"))

    def prefixes(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in (whole.slice(first, 1000) for whole in batches for first in range(0, whole.num_rows, 1000)):
            sizes, keys = np.diff(batch["keys"].offsets.to_numpy()).astype(np.int64), batch["keys"].flatten().to_numpy()
            yield batch["set_id"].to_numpy(), sizes, keys, *prefix_tokens(sizes, keys, counts.value, num, den)

    def places(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for *_, key, _ in prefixes(batches):
            yield pa.RecordBatch.from_pydict({"place": key & (PLACES - 1)})

    n_met = counts_by_place(hashed.mapInArrow(places, "place long"))
    n_blocks = context.broadcast(np.where(n_met > 1, -(-n_met // block_rows), 0))
    words = [f"w{i}" for i in range(SKETCH_WORDS)]

    def sketched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sizes, keys, row, key, short in prefixes(batches):
            blocks = n_blocks.value[key & (PLACES - 1)]
            shared = blocks > 0
            row, sketches = row[shared], parity_sketches(sizes, keys)
            columns = {"key": key[shared], "blocks": blocks[shared], "set_id": ids[row], "n": sizes[row], "short": short[shared]}
            yield pa.RecordBatch.from_pydict(columns | {w: sketches[row, i] for i, w in enumerate(words)})

    columns = ["set_id", "n", "short", *words]
    rows = hashed.mapInArrow(sketched, "key long, blocks long, set_id long, n long, short boolean, " + ", ".join(f"{w} long" for w in words))
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks"))
    dealt = rows.select("key", *columns, block.alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    cells = dealt.select(F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("cell"), *columns)
    n_groups = int((n_met * n_blocks.value).sum()) // 100_000 + 1
    groups = cells.groupBy(F.pmod("cell", F.lit(n_groups)).alias("group"))
    return groups.applyInArrow(lambda table: alike_in_cells(table, num, den), "set_a long, set_b long").distinct()


def similar_set_pairs(sets: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of distinct sets (set_a < set_b) with Jaccard ≥ threshold, found exactly.

    Only sets that are in a candidate pair, and the few that share their place, are moved to be compared.
    Columns: set_a, set_b, n_common, n_union, jaccard.
    """
    num, den = _fraction(threshold)
    checkpoint_root(sets.sparkSession)
    candidates = candidate_set_pairs(sets, threshold).checkpoint(eager=True)
    paired = candidates.select(F.explode(F.array("set_a", "set_b")).alias("set_id")).select(place("set_id").alias("place")).distinct()
    sets = sets.withColumn("place", place("set_id")).join(F.broadcast(paired), "place", "left_semi")
    sa = sets.select(F.col("set_id").alias("set_a"), F.col("shingles").alias("_sa"))
    sb = sets.select(F.col("set_id").alias("set_b"), F.col("shingles").alias("_sb"))
    inter = F.size(F.array_intersect("_sa", "_sb")).cast("long")
    verified = candidates.join(sa, "set_a").join(sb, "set_b").select(
        "set_a", "set_b", inter.alias("n_common"),
        ((F.size("_sa") + F.size("_sb")).cast("long") - inter).alias("n_union"),
    )
    return verified.filter(F.col("n_common") * den >= F.col("n_union") * num).withColumn(
        "jaccard", F.col("n_common") / F.col("n_union")
    )


def expand_to_documents(set_pairs: DataFrame, members: DataFrame, sets: DataFrame) -> DataFrame:
    """Document pairs (doc_a < doc_b) with jaccard and n_common from set pairs and copy groups."""
    ma = members.select(F.col("set_id").alias("set_a"), F.col("doc_id").alias("_da"))
    mb = members.select(F.col("set_id").alias("set_b"), F.col("doc_id").alias("_db"))
    across = set_pairs.join(ma, "set_a").join(mb, "set_b").select(
        F.least("_da", "_db").alias("doc_a"), F.greatest("_da", "_db").alias("doc_b"), "jaccard", "n_common"
    )
    copies = pairs_within(members, ["set_id"], "doc_id").select("set_id", F.col("a.doc_id").alias("doc_a"), F.col("b.doc_id").alias("doc_b"))
    within = (
        copies
        .join(sets.select("set_id", "n"), "set_id")
        .select("doc_a", "doc_b", F.lit(1.0).alias("jaccard"), F.col("n").alias("n_common"))
    )
    return across.unionByName(within)


def similar_pairs(shingles: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Every pair of documents with Jaccard ≥ threshold over their shingle sets, exactly."""
    members, sets = collapse_identical_sets(shingles)
    return expand_to_documents(similar_set_pairs(sets, threshold), members, sets)
