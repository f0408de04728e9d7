"""Packing of tokenized documents into fixed-length training sequences, as a cutting-stock problem.

Every document is cut into pieces of a full sequence and one rest.  What is left
to decide depends only on how many rests have each length, a histogram of at
most ``length`` numbers, however large the corpus.  Over it a linear program
looks for the fewest sequences: its columns are patterns (how many rests of each
class of lengths share a sequence), priced by a knapsack over its dual values.
The rounded solution says how often each pattern is used; rests of one length are
ranked, and ranks tell each rest its sequence and place there.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmine.llm.common import documents, saved, text_batches
from sparkmine.llm.tokens import default_tokenizer, encoder

PIECE_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
#: Rows of one length are ranked in this many groups, so that a length with many rows is no single task.
RANK_GROUPS = 64

Pattern = dict[int, int]


def token_pieces(docs: DataFrame, tokenizer: str, length: int, end_id: int) -> DataFrame:
    """Pieces of at most ``length`` ids of each document (doc_id, text), whose text is encoded whole
    and followed by ``end_id``.  A null text counts as empty and gives one piece with the end id alone."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer).encode, np.array([end_id], "<u4").tobytes()
        for batch, texts in text_batches(batches):
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), texts):
                ids = memoryview(encode(text) + end)
                total = len(ids) // 4
                rows += [(doc_id, s, min(length, total - s), zlib.crc32(ids[4 * s : 4 * (s + length)]), total) for s in range(0, total, length)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECE_SCHEMA)


def best_pattern(value: np.ndarray, length: int) -> tuple[float, Pattern]:
    """The pattern of largest total value: an unbounded knapsack over piece lengths 1..length."""
    best = np.zeros(length + 1)
    last = np.zeros(length + 1, dtype=int)
    for room in range(1, length + 1):
        gains = best[room - 1 :: -1] + value[1 : room + 1]
        k = int(gains.argmax())
        if gains[k] > best[room - 1] + 1e-12:
            best[room], last[room] = gains[k], k + 1
        else:
            best[room] = best[room - 1]
    pattern: Pattern = {}
    room = length
    while room > 0:
        if last[room]:
            pattern[last[room]] = pattern.get(last[room], 0) + 1
        room -= max(1, last[room])
    return float(best[length]), pattern


def solve_patterns(counts: dict[int, int], length: int, gap: float = 0.001) -> list[tuple[Pattern, float]]:
    """Patterns and how often the linear program uses them, to cover ``counts`` (piece length: pieces).

    Column generation with the revised simplex method.  It ends when the knapsack
    finds no better pattern, or when the bound it gives proves the present
    solution to be within ``gap`` of the optimum.
    """
    sizes = np.array(sorted(counts), dtype=int)
    need = np.array([counts[s] for s in sizes], dtype=float)
    patterns: list[Pattern] = [{int(s): length // int(s)} for s in sizes]
    inverse = np.diag([1.0 / (length // s) for s in sizes])
    used = inverse @ need
    row = {int(s): k for k, s in enumerate(sizes)}
    value = np.zeros(length + 1)
    for _ in range(100 * len(sizes)):  # far more steps than it takes; ends cycling
        value[sizes] = np.maximum(inverse.sum(axis=0), 0)
        worth, pattern = best_pattern(value, length)
        if worth * (1 - gap) <= 1:
            break
        column = np.zeros(len(sizes))
        for s, n in pattern.items():
            column[row[s]] = n
        step = inverse @ column
        ratios = np.where(step > 1e-9, used / np.where(step > 1e-9, step, 1), np.inf)
        out = int(ratios.argmin())
        pivot = inverse[out] / step[out]
        inverse -= np.outer(step, pivot)
        inverse[out] = pivot
        used = np.maximum(used - step * ratios[out], 0)
        used[out] = ratios[out]
        patterns[out] = pattern
    return [(p, float(u)) for p, u in zip(patterns, used) if u > 1e-9]


def length_class(size: int, width: int) -> int:
    """The multiple of ``width`` next to a length, so that a pattern of classes is full on average."""
    return max(1, (size + width // 2) // width)


def fill_sequence(counts: dict[int, int], length: int, classes: list[int], width: int) -> Pattern:
    """Piece lengths for one sequence, from those that are left: the most frequent length of each class
    but the last, then whatever fills the rest best with one or two pieces at a time."""
    pattern: Pattern = {}
    left = dict(counts)
    room = length

    def take(size: int) -> None:
        nonlocal room
        room -= size
        pattern[size] = pattern.get(size, 0) + 1
        left[size] -= 1
        if not left[size]:
            del left[size]

    for c in classes[:-1]:
        if near := [s for s in left if length_class(s, width) == c and s <= room]:
            take(max(near, key=left.__getitem__))
    if not pattern:
        take(max(left))
    while room and (fits := [s for s in left if s <= room]):
        pairs = (s for s in sorted(fits, reverse=True) if left.get(room - s, 0) > (room - s == s))
        take(room if room in left else next(pairs, max(fits)))
    return pattern


def plan_sequences(counts: dict[int, int], length: int, width: int = 16, padding: float = 0.002) -> list[tuple[Pattern, int]]:
    """Patterns and how many sequences use each; together they hold exactly ``counts`` pieces.

    The linear program sees lengths in classes of ``width``.  Its solution is rounded
    down and carried out with exact lengths, as far as sequences stay filled but for
    a share ``padding``; the pieces still left then fill sequences longest first.
    """
    plan: list[tuple[Pattern, int]] = []
    left = {s: n for s, n in counts.items() if n}

    def use(pattern: Pattern, most: float) -> int:
        times = int(min([most, *(left[s] // n for s, n in pattern.items())]))
        plan.append((pattern, times))
        for s, n in pattern.items():
            left[s] -= n * times
            if not left[s]:
                del left[s]
        return times

    histogram: dict[int, int] = {}
    for s, n in left.items():
        histogram[length_class(s, width)] = histogram.get(length_class(s, width), 0) + n
    for pattern, times in solve_patterns(histogram, length_class(length, width)):
        times = int(times + 1e-6)
        classes = [c for c, n in sorted(pattern.items(), reverse=True) for _ in range(n)]
        while times and left:
            exact = fill_sequence(left, length, classes, width)
            if sum(s * n for s, n in exact.items()) < length * (1 - padding):
                break
            times -= use(exact, times)
    while left:
        use(fill_sequence(left, length, [], width), float("inf"))
    return plan


def pack_sequences(pieces: DataFrame, length: int) -> DataFrame:
    """Adds sequence_id and offset to ``pieces`` (with doc_id, start, length), which fill sequences
    of ``length`` without gaps from offset 0.  Reads ``pieces`` three times; pass saved rows."""
    pieces = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(RANK_GROUPS)))
    groups = pieces.groupBy("length", "_group").count().collect()  # at most length x RANK_GROUPS rows
    counts: dict[int, int] = {}
    before: dict[tuple[int, int], int] = {}
    for size, group, n in sorted(map(tuple, groups)):
        before[size, group] = counts.get(size, 0)
        counts[size] = counts.get(size, 0) + n
    slots, sequence = [], 0  # (length, first rank, pieces of this length in a sequence, first sequence, offset)
    taken = dict.fromkeys(counts, 0)
    for pattern, times in plan_sequences(counts, length):
        offset = 0
        for size, n in sorted(pattern.items(), reverse=True):
            slots.append((size, taken[size], n, sequence, offset))
            taken[size] += n * times
            offset += n * size
        sequence += times
    slots.sort()
    table = np.array(slots, dtype=np.int64).reshape(-1, 5)
    far = 1 << 50
    keys = table[:, 0] * far + table[:, 1]
    first = np.zeros((length + 1, RANK_GROUPS), dtype=np.int64)
    for (size, group), n in before.items():
        first[size, group] = n

    def place(batches):
        for pdf in batches:
            size = pdf["length"].to_numpy()
            rank = first[size, pdf.pop("_group").to_numpy()] + pdf.pop("_rank").to_numpy() - 1
            slot = table[np.searchsorted(keys, size * far + rank, side="right") - 1]
            copy = rank - slot[:, 1]
            yield pdf.assign(sequence_id=slot[:, 3] + copy // slot[:, 2], offset=slot[:, 4] + copy % slot[:, 2] * size)

    ranked = pieces.withColumn("_rank", F.row_number().over(Window.partitionBy("length", "_group").orderBy("doc_id", "start")))
    columns = [c for c in pieces.columns if c != "_group"]
    schema = ", ".join(f"`{c}` {pieces.schema[c].dataType.simpleString()}" for c in columns)
    return ranked.select(*columns, "_group", "_rank").mapInPandas(place, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 0) -> DataFrame:
    """One row per piece of every document: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    Needs columns doc_id and text and ignores others.  Null and empty texts are
    one end id.  Long texts fill whole sequences and leave one rest.  Rows of one
    doc_id should be unique; repeated ones are packed as documents of their own.
    An empty table gives no rows.
    """
    return pack_sequences(saved(token_pieces(docs, tokenizer, length, end_id)), length)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in sequences of 1024 tokens, each document closed by id 0."""
    return pack_documents(documents(spark, base_dir), default_tokenizer())
