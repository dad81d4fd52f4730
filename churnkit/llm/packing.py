"""Packing documents into training sequences by length patterns.

Only the histogram of lengths is planned on, whose size depends on the sequence length and not
on the number of documents. Patterns of few lengths that fill a sequence are enumerated on a
coarse grid; non-negative least squares fits how often to use each; the counts are rounded down
and filled with real lengths; what is left goes where it fits best. Every document then finds
its place from its rank among the documents of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit.llm.shared import materialise
from churnkit.llm.tokens import encoder, share_tokenizer

#: Sequences of equal content: the lengths in order, and how many such sequences.
Pack = tuple[tuple[int, ...], int]


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 that minimises |ax - b|, by active sets: free one variable at a time."""
    x, free = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * len(b)):
        gain = a.T @ (b - a @ x)
        gain[free] = 0
        if gain.max(initial=0) <= 1e-9 * max(1.0, np.abs(b).max(initial=0)):
            break
        free[gain.argmax()] = True
        while free.any():
            best = np.zeros_like(x)
            best[free] = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            below = free & (best <= 0)
            if not below.any():
                x = best
                break
            step = (x[below] / np.maximum(x[below] - best[below], 1e-300)).min()
            x += step * (best - x)
            free &= x > 1e-12
            x[~free] = 0
    return x


def length_patterns(total: int, most: int) -> list[tuple[int, ...]]:
    """All ways to write ``total`` as at most ``most`` descending positive numbers."""

    def below(left: int, largest: int, parts: int) -> Iterator[tuple[int, ...]]:
        if not left:
            yield ()
        elif parts:
            for first in range(min(left, largest), (left - 1) // parts, -1):
                for rest in below(left - first, first, parts - 1):
                    yield (first, *rest)

    return list(below(total, total, most))


def fit_patterns(left: np.ndarray, capacity: int, grid: int, most: int) -> Iterator[Pack]:
    """Packs from fitted patterns; takes what it packs from ``left``, the count of each length."""
    unit = -(-capacity // grid)
    grid = capacity // unit
    patterns = length_patterns(grid, most)
    uses = np.zeros((grid, len(patterns)))
    for k, pattern in enumerate(patterns):
        np.add.at(uses[:, k], np.array(pattern) - 1, 1)
    coarse = -(-np.arange(1, capacity + 1) // unit)
    wanted = np.bincount(coarse, left[1:], grid + 2)[1:grid + 1]
    repeats = np.floor(nonnegative_least_squares(uses, wanted)).astype(int)
    for k in np.flatnonzero(repeats):
        todo = repeats[k]
        while todo:
            lengths: list[int] = []
            for size in patterns[k]:  # the longest lengths left in each grid cell
                largest = min(size * unit, capacity)
                if len(lengths) == len(patterns[k]) - 1:  # the last fills the sequence
                    largest = capacity - sum(lengths)
                cell = range(largest, (size - 1) * unit, -1)
                lengths.append(next((x for x in cell if left[x] > lengths.count(x)), 0))
            if not all(lengths):
                break
            n = min(todo, *(left[x] // lengths.count(x) for x in lengths))
            for x in lengths:
                left[x] -= n
            todo -= n
            yield tuple(lengths), int(n)


def plan_packs(counts: np.ndarray, capacity: int, grid: int = 64, most: int = 3) -> list[Pack]:
    """Packs for ``counts[length]`` documents of each length from 1 to ``capacity``."""
    left = np.array(counts, np.int64)
    rooms: list[int] = []
    by_room: dict[int, list[Pack]] = defaultdict(list)

    def put(lengths: tuple[int, ...], n: int) -> None:
        room = capacity - sum(lengths)
        if not by_room[room]:
            insort(rooms, room)
        by_room[room].append((lengths, n))

    for pack in fit_patterns(left, capacity, grid, most):
        put(*pack)
    for length in range(capacity, 0, -1):
        todo = int(left[length])
        while todo:
            k = bisect_left(rooms, length)
            if k == len(rooms):
                each = capacity // length
                each, n = (each, todo // each) if todo >= each else (todo, 1)
                put((length,) * each, n)
                todo -= each * n
                continue
            packs = by_room[rooms[k]]
            lengths, n = packs.pop()
            if not packs:
                rooms.pop(k)
            used = min(n, todo)
            if used < n:
                put(lengths, n - used)
            put((*lengths, length), used)
            todo -= used
    return [pack for packs in by_room.values() for pack in packs]


def place_table(packs: list[Pack], capacity: int) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset), sorted: where documents of a rank go."""
    taken, rows, sequence = np.zeros(capacity + 1, np.int64), [], 0
    for lengths, n in packs:
        offset = 0
        for length in lengths:
            rows.append((length, taken[length], sequence, offset))
            taken[length] += n
            offset += length
        sequence += n
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def tokenised_pieces(docs: DataFrame, capacity: int, tokenizer: str | None, end_id: int) -> DataFrame:
    """A row per piece of at most ``capacity`` ids, with its rank among its task's equal lengths."""
    shared = share_tokenizer(docs.sparkSession, tokenizer)
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "rank"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(shared, end_id).encode, TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = encode(text.as_py()).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    own = ids[start:start + capacity]
                    rows.append((doc_id, piece, start, len(own), zlib.crc32(own.tobytes()), part, seen[len(own)]))
                    seen[len(own)] += 1
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        cut, ", ".join(f"{n} long" for n in names)
    )


def pack_documents(
    docs: DataFrame, capacity: int = 4096, tokenizer: str | None = None, end_id: int = 1
) -> DataFrame:
    """Place every document of ``docs`` (doc_id, text) in a sequence of at most ``capacity`` ids.

    Returns a row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset.
    Only documents longer than a sequence are cut. A null text is empty and has the end id
    alone; repeated rows are packed each. No documents: no rows.
    """
    pieces = materialise(tokenised_pieces(docs, capacity, tokenizer, end_id), "pieces")
    found = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    histogram = np.zeros(capacity + 1, np.int64)
    for length, n in found.groupBy("length").agg(F.sum("n")).collect():  # at most capacity rows
        histogram[length] = n
    places = docs.sparkSession.sparkContext.broadcast(place_table(plan_packs(histogram, capacity), capacity))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = found.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, ranks, sequences, offsets = places.value.T
        order = lengths << 40 | ranks
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            at = np.searchsorted(order, length << 40 | rank, "right") - 1
            found = [pa.array(sequences[at] + rank - ranks[at]), pa.array(offsets[at])]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names[:5]), *found], names=names)

    ranked = pieces.join(before, ["part", "length"]).withColumn("rank", F.col("rank") + F.col("before"))
    return ranked.select(*names[:5], "rank").mapInArrow(place, ", ".join(f"{n} long" for n in names))
