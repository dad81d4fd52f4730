"""Collocations: phrases whose words occur together more than they do apart.

Phrases are counted in the corpus, and the frequent ones are kept as streams in two orders: by their
words from the first on (prefix order) and from the last back (suffix order). In prefix order a
phrase follows its first words, in suffix order its last words, so one pass along each stream reads
off the counts of all parts. No part is looked up, and a stream may be split anywhere: each piece
only takes over the counts that are open where it begins.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnkit.llm.shared import materialise
from churnkit.operators.ordering import running_totals

#: Bytes of text whose phrases are counted together before Spark adds the counts up.
CHUNK_BYTES = 1 << 22
BATCH_ROWS = 1 << 15
#: Places of the table of frequent pairs, a prime (8 MB). In a larger corpus more rare triples pass
#: by chance: they are counted in vain, and the result stays the same.
PLACES = 67_108_859
_BITS = 32_768  # bits per row of Spark's bitmaps
_FIRST, _SECOND = 353_868_019, 472_882_027

#: A-Z in lower case; ends of pieces become a byte that no text holds.
_PLAIN = bytearray(bytes(range(256)).lower())
for _end in b".,;:!?\n\x0b\x0c\r":
    _PLAIN[_end] = 0xFF


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[pa.BinaryScalar]]]:
    """Texts of one language at a time, about ``CHUNK_BYTES`` together."""
    for batch in batches:
        waiting, size = defaultdict(list), defaultdict(int)
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
            waiting[lang].append(text)
            size[lang] += text.as_buffer().size
            if size[lang] >= CHUNK_BYTES:
                yield lang, waiting.pop(lang)
                del size[lang]
        yield from waiting.items()


def word_ids(texts: list[pa.BinaryScalar]) -> tuple[np.ndarray, list[bytes]]:
    """Ids of the words of texts in a row, 0 at the ends of pieces, and the words by id."""
    ids: dict[bytes, int] = defaultdict(count().__next__)
    found = [np.array([ids[b"\xff"]], np.int32)]
    for text in texts:
        words = text.as_py().translate(_PLAIN).replace(b"\xff", b" \xff ").split()
        words.append(b"\xff")
        found.append(np.fromiter(map(ids.__getitem__, words), np.int32, len(words)))
    return np.concatenate(found), list(ids)


def counted(lang: str, vocabulary: list[bytes], columns: list[np.ndarray], n: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows of lang, phrase and n; ``columns`` are the ids of the first words, the second ones, ..."""
    names = pa.array([b"", *vocabulary[1:]], pa.binary()).cast(pa.string())
    for start in range(0, len(n), BATCH_ROWS):
        part = slice(start, start + BATCH_ROWS)
        parts = [names.take(pa.array(c[part])) for c in columns]
        phrase = pc.binary_join_element_wise(*parts, " ") if parts else pa.array([""])
        yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(phrase)), phrase, pa.array(n[part])], names=["lang", "phrase", "n"])


def pairs_of(ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where pairs of words start in ``ids``, and each pair as one number."""
    at = np.flatnonzero((ids[:-1] != 0) & (ids[1:] != 0))
    return at, ids[at].astype(np.int64) * size + ids[at + 1]


def count_short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of pairs, of words, and of all words (the empty phrase)."""
    for lang, texts in chunks(batches):
        ids, vocabulary = word_ids(texts)
        pairs, n = np.unique(pairs_of(ids, len(vocabulary))[1], return_counts=True)
        single = np.bincount(ids, minlength=len(vocabulary))[1:]
        yield from counted(lang, vocabulary, [], np.array([single.sum()]))
        yield from counted(lang, vocabulary, [np.arange(1, len(vocabulary))], single)
        yield from counted(lang, vocabulary, [pairs // len(vocabulary), pairs % len(vocabulary)], n)


def pair_place(lang: Column, first: Column, second: Column) -> Column:
    """Place of a pair in the table of frequent pairs, from 1."""
    hashed = F.crc32(F.concat(lang, F.lit(" "), first).cast("binary")) % PLACES * _FIRST + F.crc32(second.cast("binary")) % PLACES * _SECOND
    return hashed % PLACES + 1


def frequent_pairs(pairs: DataFrame) -> np.ndarray:
    """A table of bits, of the same size for any corpus, set at the places of ``pairs``."""
    words = F.split("phrase", " ")
    placed = pairs.select(pair_place(F.col("lang"), words[0], words[1]).alias("place"))
    rows = placed.groupBy(F.bitmap_bucket_number("place").alias("row")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    table = np.zeros((PLACES // _BITS + 1, _BITS // 8), np.uint8)
    for row in rows.toLocalIterator():
        table[row["row"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return table.ravel()


def count_triples(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """lang, phrase and n of the phrases of three words of which both pairs are among ``pairs``."""
    table = texts.sparkSession.sparkContext.broadcast(frequent_pairs(pairs))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, some in chunks(batches):
            ids, vocabulary = word_ids(some)
            size, seed = len(vocabulary), crc32(f"{lang} ".encode())
            at, pairs = pairs_of(ids, size)
            pairs, which = np.unique(pairs, return_inverse=True)
            first = np.array([crc32(w, seed) for w in vocabulary]) % PLACES * _FIRST
            second = np.array([crc32(w) for w in vocabulary]) % PLACES * _SECOND
            place = (first[pairs // size] + second[pairs % size]) % PLACES
            frequent = (table.value[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)[which]
            start = np.flatnonzero((np.diff(at) == 1) & frequent[:-1] & frequent[1:])
            triples, n = np.unique(which[start] * size + ids[at[start] + 2], return_counts=True)
            begin = pairs[triples // size]
            yield from counted(lang, vocabulary, [begin // size, begin % size, triples % size], n)

    return texts.mapInArrow(read, "lang string, phrase string, n long")


def frequent_phrases(docs: DataFrame, least_count: int) -> DataFrame:
    """lang, phrase and n of all phrases of up to three words that occur ``least_count`` times.

    The empty phrase counts all words. A phrase is no more frequent than its parts, so triples are
    counted where both of their pairs are frequent.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    often = lambda rows: rows.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)
    short = materialise(often(texts.mapInArrow(count_short, "lang string, phrase string, n long")), "short-phrases")
    triples = often(count_triples(texts, short.where(F.contains("phrase", F.lit(" ")))))
    return short.unionByName(materialise(triples, "long-phrases"))


def part_counts(phrases: DataFrame, words: Column) -> DataFrame:
    """Add ``of_0``, ``of_1`` and ``of_2``: the counts of a phrase's first none, one and two ``words``.

    The phrases are sorted by ``words``, which puts each behind its parts, and split into buckets
    of neighbours. The latest count of each length is that of the part.
    """
    order = ["lang", "x", "y", "z"]
    stream = phrases.select("*", *(F.get(words, F.lit(k)).alias(c) for k, c in enumerate("xyz")))
    stream = materialise(stream.repartitionByRange(*order).withColumn("bucket", F.spark_partition_id()), "phrase-stream")
    length = F.size("words")
    ends = stream.groupBy("bucket").agg(*(
        F.max_by(F.when(length == k, F.col("n")), F.when(length == k, F.struct(*order))).alias(f"end_{k}") for k in range(3)
    ))
    earlier = Window.partitionBy(F.lit(0)).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)  # a row per bucket
    ends = ends.select("bucket", *(F.last(f"end_{k}", ignorenulls=True).over(earlier).alias(f"open_{k}") for k in range(3)))
    so_far = Window.partitionBy("bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = stream.select("*", *(F.last(F.when(length == k, F.col("n")), ignorenulls=True).over(so_far).alias(f"last_{k}") for k in range(3)))
    return latest.join(F.broadcast(ends), "bucket").select(
        *phrases.columns, *(F.coalesce(f"last_{k}", f"open_{k}").alias(f"of_{k}") for k in range(3))
    )


def cut_score(left: Column, right: Column, after: int) -> Column:
    """Score of a phrase cut in two, floor(1000000 a² / (l r)), with exact numbers of 38 digits."""
    exact = lambda c: c.cast("decimal(19,0)")
    whole = F.lit(1_000_000).cast("decimal(7,0)") * (exact(F.col("n")) * exact(F.col("n")))
    score = F.call_function("div", whole, exact(left) * exact(right))
    return F.struct(score.alias("score"), F.lit(after).alias("after"), left.alias("l"), right.alias("r"))


def find_collocations(docs: DataFrame, least_count: int = 10, covered: float = 0.5, top: int = 2000) -> DataFrame:
    """The ``top`` collocations of two and three words of each language in ``docs`` (lang, text).

    Returns lang, rank, phrase, a (occurrences), l and r (those of its two parts at the cut that
    scores lowest), n (all words of the language) and score. A phrase is left out if a longer one
    around it occurs at least ``covered`` times as often. Phrases do not cross punctuation or line
    ends. A null language is ``und``; a null text has no words; a repeated row counts again.
    """
    phrases = frequent_phrases(docs, least_count)
    phrases = phrases.withColumn("words", F.when(F.col("phrase") == "", F.array().cast("array<string>")).otherwise(F.split("phrase", " ")))
    left = part_counts(phrases, F.col("words"))
    right = part_counts(phrases, F.reverse("words"))
    none = F.lit(None).cast("long")
    inner = lambda rows, start: rows.where((F.size("words") == 3) & (F.col("n") >= covered * F.col("of_2"))).select(
        "lang", F.array_join(F.slice("words", start, 2), " ").alias("phrase"), F.lit(True).alias("covered")
    )
    rows = left.where(F.size("words") > 1).select("lang", "phrase", "n", F.size("words").alias("length"), F.col("of_0").alias("total"), F.col("of_1").alias("l1"), F.col("of_2").alias("l2"))
    rows = rows.unionByName(right.where(F.size("words") > 1).select("lang", "phrase", F.col("of_1").alias("r1"), F.col("of_2").alias("r2")), allowMissingColumns=True)
    rows = rows.unionByName(inner(left, 1), allowMissingColumns=True).unionByName(inner(right, 2), allowMissingColumns=True)
    facts = ["n", "length", "total", "l1", "l2", "r1", "r2", "covered"]
    found = rows.groupBy("lang", "phrase").agg(*(F.max(c).alias(c) for c in facts)).where("covered is null")
    long = F.col("length") == 3
    after_one = cut_score(F.col("l1"), F.when(long, F.col("r2")).otherwise(F.col("r1")), 1)
    cuts = F.array_compact(F.array(after_one, F.when(long, cut_score(F.col("l2"), F.col("r1"), 2))))
    scored = found.select("lang", "phrase", F.col("n").alias("a"), F.col("total").alias("n"), F.array_min(cuts).alias("cut")).select("*", "cut.*")
    # the rank is counted over pieces of the sorted rows, as one language may hold most of them
    order = F.struct((-F.col("score")).alias("score"), (-F.col("a")).alias("a"), "phrase")
    ranked = running_totals(scored.withColumns({"order": order, "one": F.lit(1).cast("long")}), ["lang"], "order", ["one"])
    rank = F.col("one_before") + 1
    return ranked.select("lang", rank.alias("rank"), "phrase", "a", "l", "r", "n", "score").where(F.col("rank") <= top)
