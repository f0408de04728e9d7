"""Newswire SGML files: decode, split into records, extract bodies.

Files arrive as (path, content bytes).  Bytes are decoded as UTF-8 with each
invalid byte replaced by U+FFFD, so a damaged file is never dropped.  A
record runs from "<REUTERS" to the next "</REUTERS>"; an unclosed record at
the end of a file is truncated and set apart.  A file is the unit of storage
and is bounded in size, so splitting it inside one row is a narrow step;
the records it yields are spread over the cluster by the later shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

OPEN_TAG = "<REUTERS"
CLOSE_TAG = "</REUTERS>"
#: Well-formed UTF-8 sequences of two, three and four bytes, with a character per byte.
SEQUENCES = [
    r"[\xC2-\xDF][\x80-\xBF]",
    r"(?:\xE0[\xA0-\xBF]|\xED[\x80-\x9F]|[\xE1-\xEC\xEE\xEF][\x80-\xBF])[\x80-\xBF]",
    r"(?:\xF0[\x90-\xBF]|[\xF1-\xF3][\x80-\xBF]|\xF4[\x80-\x8F])[\x80-\xBF]{2}",
]
#: A byte beyond ASCII that is in no such sequence: looking back, none starts that reaches as far as this byte.
INVALID_BYTE = r"[\x80-\xFF](?<!" + "|".join(f"(?={sequence})[\\x80-\\xFF]{{1,{size}}}" for size, sequence in enumerate(SEQUENCES, 2)) + ")"


def byte_text(content: Column | str) -> Column:
    """File bytes as text with one character per byte, in which tags can be found and bad bytes counted."""
    return F.decode(content, "ISO-8859-1")


def bad_bytes(text: Column) -> Column:
    """The number of invalid bytes in byte_text(); a U+FFFD that the file holds itself is none."""
    return F.regexp_count(text, F.lit(INVALID_BYTE)).cast("int")


def decoded(text: Column) -> Column:
    """byte_text() as UTF-8, with U+FFFD for each invalid byte."""
    return F.encode(F.regexp_replace(text, INVALID_BYTE, "\xef\xbf\xbd"), "ISO-8859-1").cast("string")


def read_wire_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read every file of a folder and its subfolders as (path, modified, length, content) rows, one per file."""
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
        .select("path", F.col("modificationTime").alias("modified"), "length", "content")
    )


def split_records(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Complete records, and the quarantine of truncated ones.

    Records: path, record_no (0-based among the file's complete records),
    newid (NULL when absent or not a number), record text, n_bad_bytes.
    Quarantine: path, record text, reason.
    """
    text = byte_text("content")
    pieces = F.split(text, CLOSE_TAG)
    with_pieces = files.select("path", pieces.alias("_pieces"))
    closed = F.slice("_pieces", 1, F.greatest(F.size("_pieces") - 1, F.lit(0)))
    opened = F.filter(closed, lambda p: F.instr(p, OPEN_TAG) > 0)
    records = F.transform(opened, lambda p: F.concat(F.substr(p, F.instr(p, OPEN_TAG)), F.lit(CLOSE_TAG)))
    good = with_pieces.select("path", F.posexplode(records).alias("record_no", "record"))
    newid = F.regexp_extract("record", r'^<REUTERS[^>]*\bNEWID="([0-9]+)"', 1)
    good = good.select(
        "path", F.col("record_no").cast("int"), F.nullif(newid, F.lit("")).try_cast("long").alias("newid"),
        decoded(F.col("record")).alias("record"), bad_bytes(F.col("record")).alias("n_bad_bytes"),
    )
    tail = F.element_at("_pieces", -1)
    bad = with_pieces.filter(F.instr(tail, OPEN_TAG) > 0).select(
        "path", decoded(F.substr(tail, F.instr(tail, OPEN_TAG))).alias("record"), F.lit("truncated record").alias("reason")
    )
    return good, bad


def files_with_bad_bytes(files: DataFrame) -> DataFrame:
    """Files holding bytes that are not valid UTF-8, with their number."""
    return files.select("path", bad_bytes(byte_text("content")).alias("n_bad_bytes")).filter(F.col("n_bad_bytes") > 0)


def tag_text(record: Column | str, tag: str, default: str | None = None) -> Column:
    """Text between the first <tag> and the next </tag>, across lines; ``default`` (NULL) when there is none.

    Entities stay encoded and line ends become \\n, so a missing body (NULL)
    and an empty one ("") stay apart unless a placeholder is asked for.
    """
    r = F.col(record) if isinstance(record, str) else record
    found = F.get(F.regexp_extract_all(r, F.lit(f"(?s)<{tag}>(.*?)</{tag}>"), F.lit(1)), 0)
    text = F.regexp_replace(found, r"\r\n?", "\n")
    return text if default is None else F.coalesce(text, F.lit(default))


def record_bodies(records: DataFrame) -> DataFrame:
    """One row per complete record: path, record_no, newid, body."""
    return records.select("path", "record_no", "newid", tag_text("record", "BODY").alias("body"))


def documents(records: DataFrame) -> DataFrame:
    """Records that have a body and a numeric id, as (doc_id, body); records sharing an id form one document."""
    return record_bodies(records).filter(F.col("body").isNotNull() & F.col("newid").isNotNull()).select(
        F.col("newid").alias("doc_id"), "body"
    )
