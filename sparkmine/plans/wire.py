"""Similar newswire documents: records and bodies from SGML files, word
shingles, the shingle vocabulary, incidence and postings, five-hash MinHash
signatures, LSH buckets and their report, candidate and similar pairs,
near-duplicate clusters and exact duplicate bodies.

A document is a complete record with a body and a numeric NEWID; records
sharing an id form one document.  Shingles are word k-grams (k = 1 by
default) of the body split on white space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.operators.graph import connected_components
from sparkmine.operators.minhash import (
    FIVE_HASH_COEFFICIENTS,
    bucket_pairs,
    bucket_pairs_with_jaccard,
    lsh_buckets,
    minhash_signatures,
    seeded_coefficients,
    shingle_incidence,
    shingle_postings,
    shingle_sets,
    shingle_vocabulary,
    signature_bands,
    with_jaccard,
)
from sparkmine.operators.setsim import collapse_identical_sets, expand_to_documents, similar_set_pairs
from sparkmine.session import work_path
from sparkmine.sources.sinks import read_signatures, write_signatures, write_table, write_text, write_with_quarantine
from sparkmine.sources.tables import read_table
from sparkmine.sources.wire import documents, files_with_bad_bytes, record_bodies, split_records

ROWS_PER_BAND = 2
SIMILARITY_THRESHOLD = 0.8
# Banding for the approximate search: 20 bands of 7 rows.  A pair with
# Jaccard 0.8 shares a band with probability 1 − (1 − 0.8⁷)²⁰ ≈ 0.991, one
# with Jaccard 0.3 with probability ≈ 0.004.
APPROX_BANDS, APPROX_ROWS = 20, 7
APPROX_SEED = 7


def banding_recall(jaccard: float, bands: int = APPROX_BANDS, rows: int = APPROX_ROWS) -> float:
    """Probability that a pair with the given Jaccard similarity shares at least one LSH band.

    With 20 bands of 7 rows: 0.991 at Jaccard 0.8, 0.99999 at 0.9, 0.004 at 0.3.
    Verification removes every false candidate, so this is the recall of the
    approximate search, pair by pair.
    """
    return 1.0 - (1.0 - jaccard ** rows) ** bands


def wire_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "wire_files")


def records_of(files: DataFrame) -> DataFrame:
    good, _ = split_records(files)
    return good


def shingles_of(files: DataFrame, k: int = 1) -> DataFrame:
    return shingle_sets(documents(records_of(files)), "doc_id", "body", k)


def signatures_of(files: DataFrame, k: int = 1, coefficients=FIVE_HASH_COEFFICIENTS) -> DataFrame:
    return minhash_signatures(shingles_of(files, k), coefficients)


def write_records(files: DataFrame, out_dir: str) -> DataFrame:
    """Write complete records, truncated ones and the files with invalid bytes under ``out_dir``; returns the records, read back."""
    write_table(files_with_bad_bytes(files), f"{out_dir}/files_with_bad_bytes")
    return write_with_quarantine(*split_records(files), out_dir)


def wire_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per complete SGML record, with its file, position, NEWID and replaced-byte count.

    Written as a table.  Beside it are a quarantine of truncated records and a report of files that hold invalid bytes.
    """
    return write_records(wire_files(spark, base_dir), work_path(spark, "wire_records"))


def wire_truncated_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unclosed records at the end of a file: path, the partial record text and the reason."""
    _, bad = split_records(wire_files(spark, base_dir))
    return bad


def wire_files_with_bad_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files holding bytes that are not valid UTF-8, with the number of replaced sequences."""
    return files_with_bad_bytes(wire_files(spark, base_dir))


def wire_bodies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The body text of each complete record; NULL when the record has no BODY."""
    return record_bodies(records_of(wire_files(spark, base_dir)))


def wire_shingles(spark: SparkSession, base_dir: str, k: int = 1) -> DataFrame:
    """The set of word shingles of each document, one row per (doc_id, shingle)."""
    return shingles_of(wire_files(spark, base_dir), k)


def wire_shingle_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """All distinct shingles with dense 0-based ids in code point order and their document counts."""
    return shingle_vocabulary(shingles_of(wire_files(spark, base_dir)))


def wire_shingle_incidence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sparse document-by-shingle presence matrix on the vocabulary's ids."""
    sh = shingles_of(wire_files(spark, base_dir))
    return shingle_incidence(sh, shingle_vocabulary(sh))


def wire_shingle_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each shingle id, the ascending list of documents containing it."""
    sh = shingles_of(wire_files(spark, base_dir))
    return shingle_postings(shingle_incidence(sh, shingle_vocabulary(sh)))


def wire_minhash_signatures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-value MinHash signature of each document with at least one shingle, written in long form and read back."""
    return read_signatures(spark, write_signatures(signatures_of(wire_files(spark, base_dir)), work_path(spark, "signatures")))


def buckets_of(files: DataFrame) -> DataFrame:
    return lsh_buckets(signature_bands(signatures_of(files), ROWS_PER_BAND))


def wire_lsh_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    """LSH buckets of bands of 2 signature values: (band, bucket, n_docs, doc_ids)."""
    return buckets_of(wire_files(spark, base_dir))


def bucket_report(buckets: DataFrame) -> DataFrame:
    """One text line per bucket: band, bucket values, document count and ids."""
    line = F.format_string(
        "Band: %d, Hash: %s, Document Id (%d): %s",
        F.col("band"), F.array_join(F.col("bucket").cast("array<string>"), "-"), F.col("n_docs"),
        F.array_join(F.col("doc_ids").cast("array<string>"), ", "),
    )
    return buckets.select("band", line.alias("line"))


def wire_bucket_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text report of the LSH buckets, one line per bucket, written as text with a folder for each band."""
    report = bucket_report(buckets_of(wire_files(spark, base_dir)))
    path = write_text(report, work_path(spark, "bucket_report"), partition_by=["band"])
    return spark.read.text(path).select(F.col("band").cast("int"), F.col("value").alias("line"))


def wire_candidate_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Document pairs sharing at least one LSH bucket, with shared bands and exact Jaccard."""
    return bucket_pairs_with_jaccard(shingles_of(wire_files(spark, base_dir)), FIVE_HASH_COEFFICIENTS, ROWS_PER_BAND)


def wire_similar_pairs(spark: SparkSession, base_dir: str, threshold: float = SIMILARITY_THRESHOLD) -> DataFrame:
    """All document pairs with Jaccard ≥ 0.8, found exactly (prefix filtering, then verification)."""
    members, sets = collapse_identical_sets(shingles_of(wire_files(spark, base_dir)))
    pairs = expand_to_documents(similar_set_pairs(sets, threshold), members, sets)
    return pairs.select("doc_a", "doc_b", "jaccard", "n_common")


def approximate_similar_pairs(shingles: DataFrame, threshold: float = SIMILARITY_THRESHOLD,
                              bands: int = APPROX_BANDS, rows: int = APPROX_ROWS, seed: int = APPROX_SEED) -> DataFrame:
    """Near-duplicate pairs by MinHash and LSH, each verified by its exact Jaccard.

    Identical sets are collapsed first, so exact copies are paired without
    hashing and never flood one bucket.  Candidate pairs of distinct sets
    come from shared bands; false candidates are removed by verification,
    so the output has no false pair and misses only what the banding misses.
    """
    members, sets = collapse_identical_sets(shingles)
    set_shingles = sets.select(F.col("set_id").alias("doc_id"), F.explode("shingles").alias("shingle"))
    sigs = minhash_signatures(set_shingles, seeded_coefficients(bands * rows, seed))
    cand = bucket_pairs(signature_bands(sigs, rows))
    arrays = sets.select(F.col("set_id").alias("doc_id"), "shingles")
    verified = with_jaccard(cand, arrays).filter(F.col("jaccard") >= F.lit(threshold))
    set_pairs = verified.select(F.col("doc_a").alias("set_a"), F.col("doc_b").alias("set_b"), "n_common", "jaccard")
    return expand_to_documents(set_pairs, members, sets)


def wire_similar_pairs_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate pairs found by MinHash and LSH, verified, Jaccard ≥ 0.8."""
    pairs = approximate_similar_pairs(shingles_of(wire_files(spark, base_dir)))
    return pairs.select("doc_a", "doc_b", "jaccard")


def duplicate_clusters(shingles: DataFrame, threshold: float = SIMILARITY_THRESHOLD) -> DataFrame:
    """Connected components of documents joined by Jaccard ≥ threshold: (doc_id, cluster_id, cluster_size).

    Components are found on the graph of distinct sets (copies share a node),
    then expanded to documents; cluster_id is the smallest doc_id inside.
    """
    members, sets = collapse_identical_sets(shingles)
    edges = similar_set_pairs(sets, threshold).select(F.col("set_a").alias("src"), F.col("set_b").alias("dst"))
    comp = connected_components(sets.select(F.col("set_id").alias("id")), edges)
    docs = members.join(comp.withColumnRenamed("id", "set_id"), "set_id")
    clusters = docs.groupBy("component").agg(
        F.min("doc_id").alias("cluster_id"), F.count(F.lit(1)).alias("cluster_size")
    )
    return docs.join(clusters, "component").select("doc_id", "cluster_id", "cluster_size")


def wire_duplicate_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate clusters: connected components of pairs with Jaccard ≥ 0.8."""
    return duplicate_clusters(shingles_of(wire_files(spark, base_dir)))


def exact_duplicate_bodies(docs: DataFrame) -> DataFrame:
    """Groups of documents whose bodies are exactly equal: (first_doc, n_docs, doc_ids)."""
    pairs = docs.select("body", "doc_id").distinct()
    groups = pairs.groupBy("body").agg(F.sort_array(F.collect_list("doc_id")).alias("doc_ids"))
    return groups.filter(F.size("doc_ids") >= 2).select(
        F.col("doc_ids")[0].alias("first_doc"), F.size("doc_ids").cast("long").alias("n_docs"), "doc_ids"
    )


def wire_exact_duplicate_bodies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose bodies are exactly equal, empty bodies included."""
    return exact_duplicate_bodies(documents(records_of(wire_files(spark, base_dir))))
