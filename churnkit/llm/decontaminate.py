"""Benchmark decontamination: Wu-Manber multi-pattern search over words.

Every run of ten consecutive words of a benchmark item is a pattern. A table tells for each
block of two words how far the search may jump ahead because no pattern can end sooner; only at
blocks that end a pattern are the patterns of that block compared with the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.llm.words import letter_words

WINDOW = 10
#: Benchmark words searched for at once: bounds what is broadcast and held by a task.
BLOCK_WORDS = 500_000

Item = tuple[int, list[bytes]]


class PatternTable:
    """Shift table and buckets for patterns of one length."""

    def __init__(self, length: int):
        self.length, self.block = length, min(2, length)
        self.shift: dict[tuple, int] = {}
        self.buckets: dict[tuple, dict[tuple, set[int]]] = {}

    def add(self, pattern: tuple, item_id: int) -> None:
        for end in range(self.block, self.length + 1):
            block, jump = pattern[end - self.block:end], self.length - end
            self.shift[block] = min(jump, self.shift.get(block, jump))
        self.buckets.setdefault(pattern[-self.block:], {}).setdefault(pattern, set()).add(item_id)

    def search(self, words: list[bytes]) -> Iterator[tuple[int, int, set[int]]]:
        """Start, end and items of every occurrence, by ascending start."""
        end, n, length, block = self.length, len(words), self.length, self.block
        jump, furthest = self.shift.get, self.length - self.block + 1
        while end <= n:
            last = tuple(words[end - block:end])
            if ahead := jump(last, furthest):
                end += ahead
                continue
            if items := self.buckets[last].get(tuple(words[end - length:end])):
                yield end - length, end, items
            end += 1


def pattern_tables(items: list[Item], window: int = WINDOW) -> list[PatternTable]:
    """A table per pattern length: ``window``, and each length of the items shorter than that."""
    tables: dict[int, PatternTable] = {}
    for item_id, words in items:
        length = min(window, len(words))
        table = tables.setdefault(length, PatternTable(length))
        for start in range(len(words) - length + 1):
            table.add(tuple(words[start:start + length]), item_id)
    return list(tables.values())


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined, in order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def share_benchmark(benchmark: DataFrame, block_words: int = BLOCK_WORDS) -> list[Broadcast]:
    """Send the benchmark's words (item_id, text) to the executors in blocks of bounded size.

    Items without an id or without words are left out; a repeated id stands for all its texts.
    """
    context, blocks, items, size = benchmark.sparkSession.sparkContext, [], [], 0
    rows = benchmark.where("item_id is not null and text is not null").select("item_id", "text")
    for item_id, text in rows.toLocalIterator():
        if words := letter_words(text.encode()):
            items.append((item_id, words))
            size += len(words)
        if size >= block_words:
            blocks.append(context.broadcast(items))
            items, size = [], 0
    return [*blocks, context.broadcast(items)] if items else blocks


_last: list = [None, 0, []]


def _block_tables(items: list[Item], window: int) -> list[PatternTable]:
    """The tables of one block; a Python worker holds those of the last block used."""
    if _last[0] is not items or _last[1] != window:
        _last[:] = [items, window, pattern_tables(items, window)]
    return _last[2]


def search_texts(texts: list[bytes | None], blocks: list[list[Item]], window: int) -> tuple[list[int], list[list], list[list]]:
    """Per text: number of words, merged hit spans, and the sorted ids of the items found."""
    n_words = [0] * len(texts)
    spans: list[list] = [[] for _ in texts]
    found: list[set] = [set() for _ in texts]
    for block in blocks or [[]]:
        tables = _block_tables(block, window)
        for k, text in enumerate(texts):
            words = letter_words(text)
            n_words[k] = len(words)
            for table in tables:
                for start, end, items in table.search(words):
                    spans[k].append((start, end))
                    found[k] |= items
    return n_words, [merge_spans(s) for s in spans], [sorted(f) for f in found]


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Where the words of ``docs`` (doc_id, text) repeat a window of benchmark words.

    Returns doc_id, n_words, spans (start and end word of each stretch inside occurrences) and
    item_ids. A null text has no words. Every input row gives one row, repeated ids included.
    """
    blocks = share_benchmark(benchmark)
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            n_words, spans, items = search_texts(texts, [b.value for b in blocks], window)
            spans = [[{"start": a, "end": b} for a, b in own] for own in spans]
            columns = [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(spans, span), pa.array(items, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "spans", "item_ids"])

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        search, "doc_id long, n_words long, spans array<struct<start: long, end: long>>, item_ids array<long>"
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the documents that hold a window of benchmark words; all columns stay."""
    blocks = share_benchmark(benchmark)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            _, spans, _ = search_texts(texts, [b.value for b in blocks], window)
            yield batch.filter(pa.array([not own for own in spans], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
