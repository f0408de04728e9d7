"""Web archives: pages written as WARC files, and WARC files read as one nested row per capture.

A capture is a transaction of several records: the request, the response, and metadata about
both.  They may lie anywhere in an archive; all but one name the remaining one in WARC-Concurrent-To, and
that identifier brings them together.  A page whose payload another page has as well becomes a revisit record, which
refers to that page's response instead of holding the payload again.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm.common import stored
from sparkmine.session import work_path

#: Ends the head of a record, and the record.
GAP = "\r\n\r\n"
VERSION = "WARC/1.1"
DIGITS_32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORD = "record_id string, type string, concurrent_to string, refers_to string, url string, captured string, payload_bytes long, payload_digest string, head string, payload binary"


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base32: five hexadecimal digits make four of base 32."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(payload), 5 * k + 1, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*parts), *DIGITS_32)


def record_id(kind: str, page_id: Column, digest: Column) -> Column:
    """The identifier of a page's record: always the same, so that a task that runs again writes the same file."""
    uuid = F.regexp_replace(F.md5(F.concat_ws("|", F.lit(kind), page_id.cast("string"), digest)), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
    return F.concat(F.lit("<urn:uuid:"), uuid, F.lit(">"))


def lines(first: Column | str, fields: dict[str, Column | str]) -> Column:
    """A first line and ``name: value`` lines; those with a null value are left out."""
    return F.concat_ws("\r\n", *(F.lit(v) if isinstance(v, str) else v for v in [first, *(F.concat(F.lit(f"{n}: "), F.lit(v) if isinstance(v, str) else v) for n, v in fields.items())]))


def record(fields: dict[str, Column | str], block: Column) -> Column:
    return F.concat(lines(VERSION, fields | {"Content-Length": F.octet_length(block).cast("string")}), F.lit(GAP), block)


def write_captures(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Writes each row of ``pages`` (page_id, url, html) as a request, a response or revisit, and a metadata record.

    Files are gzip-compressed WARC.  The payload is the html in UTF-8, empty for null.  Of
    pages with equal payloads of at least ``least_bytes`` bytes, the one with the largest page_id holds the
    payload and the others revisit it.  Repeated rows hold it each, but count as one
    capture when read.  The capture time is the time of writing.  Other columns are not written.
    """
    payload = F.coalesce("html", F.lit(""))
    # a header is one line, so white space in a url is written as in a link
    url = F.replace(F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")), F.lit(" "), F.lit("%20"))
    captures = pages.select("page_id", url.alias("url"), payload.alias("payload"), payload_digest(payload).alias("digest"))
    equal = captures.filter(F.octet_length("payload") >= least_bytes).groupBy("digest")
    # stored, so that Spark knows its size: where it is small, payloads are not shuffled
    shared = stored(equal.agg(F.max(F.struct("page_id", "url")).alias("holder"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    page_id, digest, holder = F.col("page_id"), F.col("digest"), F.col("holder")
    revisits = F.coalesce(holder["page_id"] > page_id, page_id.isNull() & holder["page_id"].isNotNull())

    now, response = F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"), record_id("response", page_id, digest)
    common = {"WARC-Date": now, "WARC-Target-URI": F.col("url")}
    host, target = (F.regexp_extract(F.coalesce("url", F.lit("")), r"^\w+://([^/?#]*)/?([^#]*)", k) for k in (1, 2))
    request = F.concat(lines(F.concat(F.lit("GET /"), target, F.lit(" HTTP/1.1")), {"Host": host}), F.lit(GAP))
    answer = F.concat(lines("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": F.octet_length("payload").cast("string")}), F.lit(GAP))
    kept = {"WARC-Record-ID": response, "WARC-Payload-Digest": F.concat(F.lit("sha1:"), digest), "Content-Type": "application/http; msgtype=response"}
    again = {
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": record_id("response", holder["page_id"], digest),
        "WARC-Refers-To-Target-URI": holder["url"],
    }
    beside = common | {"WARC-Concurrent-To": response}
    records = [
        record({"WARC-Type": "request", "WARC-Record-ID": record_id("request", page_id, digest)} | beside | {"Content-Type": "application/http; msgtype=request"}, request),
        F.when(revisits, record({"WARC-Type": "revisit"} | common | kept | again, answer)).otherwise(record({"WARC-Type": "response"} | common | kept, F.concat(answer, F.col("payload")))),
        record({"WARC-Type": "metadata", "WARC-Record-ID": record_id("metadata", page_id, digest)} | beside | {"Content-Type": "application/warc-fields"}, F.coalesce(F.concat(F.lit("page-id: "), page_id.cast("string")), F.lit(""))),
    ]
    written = captures.join(shared, "digest", "left").select(F.concat_ws(GAP, *records))
    written.write.text(path, compression="gzip", lineSep=GAP)


def fields_of(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n"))
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


def parsed(head: bytes, block: bytes, payloads: bool) -> tuple:
    """A record as the columns of RECORD."""
    fields = fields_of(head)
    kind, payload, size, digest = fields.get("warc-type"), None, None, None
    if kind in ("response", "revisit"):
        message, _, payload = block.partition(GAP.encode()) if fields.get("content-type", "").startswith("application/http") else (b"", b"", block)
        if kind == "response":
            size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
        else:  # the payload is elsewhere; the copied answer says how long it is
            length = fields_of(message).get("content-length", "")
            size, digest, payload = int(length) if length.isdigit() else None, fields.get("warc-payload-digest", "").removeprefix("sha1:") or None, None
    else:
        message = block
    named = [fields.get(n) for n in ("warc-record-id", "warc-type", "warc-concurrent-to", "warc-refers-to", "warc-target-uri", "warc-date")]
    return *named, size, digest, message.decode("utf-8", "replace"), payload if payloads else None


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of the gzip-compressed WARC files in ``path``, each with the head of its HTTP message or its text.

    payload_bytes and payload_digest are those of the full payload, for revisits as their record states them.
    ``payloads`` says whether the payloads themselves are wanted.  A record cut off at the end of a file is left out.
    """
    pieces = spark.read.text(path, lineSep=GAP).select(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("from"), F.col("value").cast("binary").alias("piece"))
    schema = pa.schema([(n, {"long": pa.int64(), "binary": pa.binary()}.get(t, pa.string())) for n, t in (c.split() for c in RECORD.split(", "))])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rest, head = None, bytearray(), None
        for batch in batches:
            found = []
            for file, start, piece in zip(*(c.to_pylist() for c in batch.columns)):
                if start:
                    raise ValueError("a WARC file was split between tasks: compress it with gzip")
                if file != current:
                    current, rest, head = file, bytearray(), None
                rest += piece + GAP.encode()
                while True:  # a block can hold gaps of its own, or end with half of one
                    if head is None and GAP.encode() in rest:
                        head, _, rest = rest.partition(GAP.encode())
                        if not head.lstrip().startswith(b"WARC/"):
                            raise ValueError("not a WARC file, or a record of another length than it says")
                        length = int(fields_of(head)["content-length"])
                    if head is None or len(rest) < length + len(GAP):
                        break
                    found.append(parsed(head, bytes(rest[:length]), payloads))
                    del rest[: length + len(GAP)]
                    head = None
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in found], schema)

    return pieces.mapInArrow(read, RECORD)


def read_captures(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """(capture_id, response, request, metadata): the records of each capture in the WARC files of ``path``.

    ``response`` can be a revisit.  A part that the archive lacks is null; a record that stands in it twice counts once.
    """
    parts = {"response": ["response", "revisit"], "request": ["request"], "metadata": ["metadata"]}
    records = read_records(spark, path, payloads).filter(F.col("type").isin(sum(parts.values(), [])))
    whole = F.struct(*(c.split()[0] for c in RECORD.split(", ")))
    return records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
        *(F.first(F.when(F.col("type").isin(kinds), whole), ignorenulls=True).alias(name) for name, kinds in parts.items())
    )


def page_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """All pages written as WARC files and read back: their payloads' size and digest, and which page's response a revisit refers to."""
    path = work_path(spark, "warc")
    write_captures(spark.read.parquet(f"{base_dir}/pages.parquet"), path)
    page_id = F.regexp_extract("metadata.head", r"page-id: (-?\d+)", 1).try_cast("bigint")
    captures = stored(read_captures(spark, path, payloads=False).select(page_id.alias("page_id"), "response.*"))
    holders = captures.filter(F.col("type") == "response").select(F.col("record_id").alias("refers_to"), F.col("page_id").alias("holder"))
    return captures.join(holders, "refers_to", "left").select(
        "page_id", "payload_bytes", "payload_digest", F.col("type").alias("record_type"), F.col("holder").alias("refers_to")
    )
