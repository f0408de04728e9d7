"""Token ids in compact files: patched frame-of-reference blocks with an index.

One file image holds the ids of consecutive documents.  Its ids are cut into
blocks of 1024.  A block stores its minimum, the differences from it packed at a
width that fits most of them, and the few larger ones in an exception list;
the width is the percentile of the block's bit lengths that costs least.
An index of block starts lets a reader decode any block alone.

Images are rows of a Parquet data set, so they are written and read through
whatever storage Spark reaches.  Layout of an image, little-endian:
  "PFR1", u32 documents, u32 ids, u32 blocks
  i64 document ids | u32 ids per document | u32 block starts (in bytes)
  blocks: u32 minimum, u8 width, u8 unused, u16 exceptions,
          packed differences, u16 positions and u32 values of the exceptions
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm.common import documents, text_batches
from sparkmine.llm.tokens import default_tokenizer, encoder
from sparkmine.session import work_path

BLOCK = 1024
MAGIC = b"PFR1"
IMAGE_SCHEMA = "part int, first_position long, first_doc_id long, n_ids long, image binary"


def bit_lengths(values: np.ndarray) -> np.ndarray:
    """Bits needed by each unsigned 32-bit value."""
    return np.frexp(values.astype(np.float64))[1].astype(np.uint8)


def pack(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of BLOCK values to rows of packed bytes, ``width`` bits each."""
    bits = np.empty((*values.shape, width), dtype=np.uint8)
    for bit in range(width):
        bits[..., bit] = (values >> np.uint32(bit)) & np.uint32(1)
    return np.packbits(bits.reshape(len(values), -1), axis=1, bitorder="little")


def unpack(rows: np.ndarray, width: int) -> np.ndarray:
    """The inverse of pack()."""
    bits = np.unpackbits(rows, axis=1, bitorder="little").reshape(len(rows), BLOCK, width)
    values = np.zeros((len(rows), BLOCK), dtype=np.uint32)
    for bit in range(width):
        values |= bits[..., bit].astype(np.uint32) << np.uint32(bit)
    return values


def encode_image(doc_ids: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> bytes:
    """A file image of documents with ``counts`` ids each; the last block is filled with its last id."""
    n_blocks = -(-len(ids) // BLOCK)
    padded = np.concatenate([ids, np.repeat(ids[-1:], n_blocks * BLOCK - len(ids))]).astype(np.uint32).reshape(n_blocks, BLOCK)
    low = padded.min(axis=1) if n_blocks else np.zeros(0, np.uint32)
    rest = padded - low[:, None]
    lengths = bit_lengths(rest)
    by_length = np.sort(lengths, axis=1, kind="stable")
    # cost in bits of packing at each percentile's width, with 48 bits for each value above it
    shares = np.array([0.75, 0.85, 0.9, 0.95, 0.98, 1.0])
    at = np.ceil(shares * BLOCK).astype(int) - 1
    above = np.stack([(lengths > by_length[:, [k]]).sum(axis=1) for k in at], axis=1) if n_blocks else np.zeros((0, len(at)), int)
    width = np.take_along_axis(by_length[:, at], (by_length[:, at].astype(int) * BLOCK + 48 * above).argmin(axis=1)[:, None], axis=1)[:, 0] if n_blocks else np.zeros(0, int)
    blocks: list[bytes] = [b""] * n_blocks
    for w in np.unique(width):
        rows = np.flatnonzero(width == w)
        packed = pack(rest[rows], int(w))
        outlier = lengths[rows] > w
        for k, row in enumerate(rows):
            places = np.flatnonzero(outlier[k])
            head = int(low[row]).to_bytes(4, "little") + bytes((int(w), 0)) + len(places).to_bytes(2, "little")
            blocks[row] = head + packed[k].tobytes() + places.astype("<u2").tobytes() + rest[row, places].astype("<u4").tobytes()
    starts = np.concatenate([[0], np.cumsum([len(b) for b in blocks])])[:-1].astype("<u4")
    head = np.array([len(doc_ids), len(ids), n_blocks], dtype="<u4").tobytes()
    return b"".join([MAGIC, head, doc_ids.astype("<i8").tobytes(), counts.astype("<u4").tobytes(), starts.tobytes(), *blocks])


def decode_image(image: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document ids, ids per document, all ids) of a file image."""
    if image[:4] != MAGIC:
        raise ValueError("not a token file image")
    n_docs, n_ids, n_blocks = np.frombuffer(image, "<u4", 3, 4).tolist()
    at = 16
    doc_ids = np.frombuffer(image, "<i8", n_docs, at)
    counts = np.frombuffer(image, "<u4", n_docs, at + 8 * n_docs)
    at += 12 * n_docs
    starts = np.frombuffer(image, "<u4", n_blocks, at).astype(np.int64) + at + 4 * n_blocks
    data = np.frombuffer(image, np.uint8)
    head = data[starts[:, None] + np.arange(8)]
    low = head[:, :4].copy().view("<u4")[:, 0]
    width, n_odd = head[:, 4], head[:, 6:].copy().view("<u2")[:, 0]
    values = np.zeros((n_blocks, BLOCK), dtype=np.uint32)
    for w in np.unique(width):
        rows = np.flatnonzero(width == w)
        size = int(w) * BLOCK // 8
        values[rows] = unpack(data[starts[rows, None] + 8 + np.arange(size)], int(w))
    for row in np.flatnonzero(n_odd):
        place, n = int(starts[row]) + 8 + int(width[row]) * BLOCK // 8, int(n_odd[row])
        values[row, np.frombuffer(image, "<u2", n, place)] = np.frombuffer(image, "<u4", n, place + 2 * n)
    return doc_ids, counts, (values + low[:, None]).reshape(-1)[:n_ids]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, ids_per_image: int = 1_000_000) -> None:
    """Encodes ``docs`` (doc_id, text) in ascending doc_id order and writes the file images to ``path``.

    Each text is encoded whole and followed by ``end_id``; a null text counts as
    empty, so it holds the end id alone.  Other columns are ignored.  Rows of equal
    doc_id stay separate documents, next to each other.  Documents are dealt by
    ranges of doc_id, and a task holds one image of about ``ids_per_image`` ids at a time.
    """

    def images(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, encode, end = TaskContext.get().partitionId(), encoder(tokenizer).encode, np.array([end_id], "<u4").tobytes()
        doc_ids: list[int] = []
        texts_ids: list[bytes] = []
        held = position = 0

        def image() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts_ids), "<u4")
            counts = np.array([len(x) // 4 for x in texts_ids])
            row = [part], [position], [doc_ids[0]], [len(ids)], [encode_image(np.array(doc_ids), counts, ids)]
            return pa.RecordBatch.from_arrays(
                [pa.array(v, t) for v, t in zip(row, (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                ["part", "first_position", "first_doc_id", "n_ids", "image"],
            )

        for batch, texts in text_batches(batches):
            for doc_id, text in zip(batch.column(0).to_pylist(), texts):
                doc_ids.append(doc_id)
                texts_ids.append(encode(text) + end)
                held += len(texts_ids[-1]) // 4
                if held >= ids_per_image:
                    yield image()
                    position += held
                    doc_ids, texts_ids, held = [], [], 0
        if doc_ids:
            yield image()

    (
        docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        .mapInArrow(images, IMAGE_SCHEMA).write.parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids): every document of the file images, ids as a little-endian unsigned 32-bit binary.

    ``start`` counts the ids of all documents before it.  Only the totals of the
    writing tasks, one row each, pass through the driver.
    """
    images = spark.read.parquet(path)
    totals = images.groupBy("part").agg(F.sum("n_ids").alias("n"), F.min("first_doc_id").alias("first")).orderBy("first", "part").collect()
    before = dict(zip([r.part for r in totals], np.concatenate([[0], np.cumsum([r.n for r in totals])]).tolist()))

    def texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, position, image in zip(*(batch.column(k).to_pylist() for k in range(3))):
                doc_ids, counts, ids = decode_image(image)
                ends = np.cumsum(counts, dtype=np.int64)
                data = ids.astype("<u4").tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids), pa.array(before[part] + position + ends - counts), pa.array([data[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), counts.tolist())], pa.binary())],
                    ["doc_id", "start", "ids"],
                )

    return images.select("part", "first_position", "image").mapInArrow(texts, "doc_id long, start long, ids binary")


def document_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes all documents as token files, each closed by id 2, reads them back and returns
    (doc_id, start, n_tokens, ids_crc32) from the files."""
    path = work_path(spark, "token-files")
    write_token_files(documents(spark, base_dir), path, default_tokenizer(), end_id=2)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
