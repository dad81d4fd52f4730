"""N-gram Jaccard join by chosen paths.

Every text becomes its set of five-word shingles; texts with equal sets are one from then on. A run
splits all sets by the value of a sampled position of their sketches, and splits again what is still
a large bucket; sets in a small bucket are compared pairwise by a sample of their shingles, which is
the whole set of a short text. Similar sets choose the same path with a known chance, so runs are
repeated until the chance of missing a pair is below the target. Sets that are linked in this way
are then compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.llm.components import connected_components
from churnkit.llm.membership import likely_members
from churnkit.llm.shared import materialise
from churnkit.llm.words import LETTERS

SHINGLE_WORDS = 5
POSITIONS = 64
#: Sets compared pairwise at once.
BUCKET = 200
#: A large bucket is linked as a whole if most pairs of so many of its sets have this share of the
#: wanted similarity, as near copies of one text do; the exact comparison then tells them apart.
PROBE, ALIKE = 40, 0.8
#: After so many splits, buckets that are still large are compared block by block.
MAX_SPLITS = 8
#: Shingles sampled from a set, those with the smallest hashes.
SAMPLE = 256
#: Sets of one component compared exactly in one task.
BLOCK = 500

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finisher of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: Odd factors, each of which puts 64-bit hashes in another order.
_ORDERS = _mixed(np.arange(1, POSITIONS + 1, dtype=np.uint64) * _STEP) | np.uint64(1)


def shingles(text: bytes | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's runs of ``words`` words.

    Words are lower-cased letters and digits. A shorter text is one shingle; without words: none.
    """
    plain = b" ".join(text.translate(LETTERS).split()) if text else b""
    if not plain:
        return np.empty(0, np.uint64)
    letters = np.frombuffer(plain, np.uint8)
    blanks = np.flatnonzero(letters == 32)
    starts, ends = np.append(0, blanks + 1), np.append(blanks, len(letters))
    n = max(1, len(starts) - words + 1)
    starts, ends = starts[:n], ends[-n:]
    powers = np.cumprod(np.full(len(letters), _STEP))
    sums = np.append(np.uint64(0), np.cumsum(letters * powers))
    inverse = np.uint64(pow(int(_STEP), -1, 1 << 64))
    back = np.append(np.uint64(1), np.cumprod(np.full(len(letters), inverse)))
    return np.unique(_mixed((sums[ends] - sums[starts]) * back[starts]))


def sketch(hashes: np.ndarray) -> np.ndarray:
    """The shingle that comes first in each of 64 orders of all shingles.

    Every position agrees with a chance equal to the similarity, however short the texts are.
    """
    parts = (hashes[k:k + 4096] for k in range(0, len(hashes), 4096))
    first = np.min([np.multiply.outer(_ORDERS, part).min(axis=1) for part in parts], axis=0)
    return (_mixed(first) >> np.uint64(32)).astype(np.uint32).view(np.int32)


def sample(hashes: np.ndarray) -> bytes:
    """The smallest hashes of a sorted set, 32 bits of each."""
    return (hashes[:SAMPLE] >> np.uint64(32)).astype("<u4").tobytes()


def text_sets(docs: DataFrame) -> DataFrame:
    """doc_id, set_id (equal for equal shingle sets, null without words), sketch and sample."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sketches, samples = [], [], []
            for text in batch.column("text"):
                hashes = shingles(text.as_py())
                ids.append(hashlib.blake2b(hashes.tobytes(), digest_size=16).digest() if len(hashes) else None)
                sketches.append(sketch(hashes) if len(hashes) else None)
                samples.append(sample(hashes))
            columns = [batch.column("doc_id"), pa.array(ids, pa.binary()), pa.array(sketches, pa.list_(pa.int32())), pa.array(samples, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "set_id", "sketch", "sample"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        read, "doc_id long, set_id binary, sketch array<int>, sample binary"
    )


def runs_needed(similarity: float, recall: float, splits: int = 3) -> int:
    """Runs after which a pair of ``similarity`` has met with chance ``recall``.

    Each split samples one position, and every fourth time a second one. ``splits`` are allowed
    for; most pairs meet after one.
    """
    meet = 1.0
    for _ in range(splits):
        once = similarity * meet
        meet = 0.75 * once + 0.25 * (1 - (1 - once) ** 2)
    return ceil(log(1 - recall) / log(1 - meet))


def split_paths(rows: DataFrame) -> DataFrame:
    """Extend each row's path by one sampled position, or by either of two.

    ``second`` is the chance of a second position, the same for all rows of a path.
    """
    draw = lambda k, n: F.pmod(F.xxhash64("path", F.lit(k)), F.lit(n)).cast("int")
    both = F.array(draw(1, POSITIONS), draw(2, POSITIONS))
    chosen = F.when(draw(0, 1000) < 1000 * F.col("second"), both).otherwise(F.slice(both, 1, 1))
    value = lambda i: F.xxhash64("path", i, F.get("sketch", i))
    return rows.withColumn("path", F.explode(F.array_distinct(F.transform(chosen, value))))


def common_members(sets: list[np.ndarray]) -> np.ndarray:
    """How many members each two of ``sets`` share."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, shared = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    often = shared[column] > 1
    row, column = row[often], np.unique(column[often], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for start in range(0, int(column.max(initial=-1)) + 1, 2048):
        part = slice(*np.searchsorted(column, (start, start + 2048)))
        has = np.zeros((len(sets), 2048), np.float32)
        has[row[part], column[part] - start] = 1
        common += has @ has.T
    return common


def alike_by_samples(samples: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which sets are similar as far as their samples tell.

    Two samples are compared up to the smaller of their largest hashes, below which both are
    complete. Sets that fit in their samples are told exactly; for others ``similarity`` is lowered
    by four standard errors, which about one pair in thirty thousand exceeds.
    """
    ends = np.array([s[-1] if len(s) == SAMPLE else np.iinfo(np.uint32).max for s in samples], np.uint32)
    limits = np.minimum.outer(ends, ends)
    below = np.stack([np.searchsorted(s, limit, "right") for s, limit in zip(samples, limits, strict=True)])
    common = common_members(samples)
    cut = limits < np.iinfo(np.uint32).max
    least = similarity - cut * 4 * (similarity * (1 - similarity) / SAMPLE) ** 0.5
    return common >= least * (below + below.T - common) - 1e-3


def bucket_samples(rows: DataFrame, samples: DataFrame) -> DataFrame:
    """The members (node, sample) of each path's bucket; ``rows`` are read twice."""
    near = likely_members(samples, "node", rows)
    return rows.join(near, "node").groupBy("path").agg(F.collect_list(F.struct("node", "sample")).alias("members"))


def similar_in_buckets(buckets: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) that join the similar sets of each bucket, at most one per member."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for bucket in batch.column("members"):
                nodes = bucket.values.field("node").to_numpy()
                linked = component_of(alike_by_samples(members_samples(bucket), similarity), nodes)
                a.extend(nodes[linked != nodes])
                b.extend(linked[linked != nodes])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return buckets.mapInArrow(compare, "a long, b long")


def alike_buckets(probes: DataFrame, similarity: float) -> DataFrame:
    """path and alike: whether most pairs of each bucket's probe come near ``similarity``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = [bool(alike_by_samples(members_samples(bucket), ALIKE * similarity).mean() > 0.5) for bucket in batch.column("members")]
            yield pa.RecordBatch.from_arrays([batch.column("path"), pa.array(alike, pa.bool_())], names=["path", "alike"])

    return probes.mapInArrow(compare, "path long, alike boolean")


def members_samples(bucket: pa.ListScalar) -> list[np.ndarray]:
    return [np.frombuffer(s.as_buffer(), "<u4") for s in bucket.values.field("sample")]


def component_of(alike: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """The smallest node connected to each node by true cells of the symmetric matrix ``alike``."""
    largest, best = nodes.max(), nodes
    while True:
        near = np.minimum(best, np.where(alike, best, largest).min(axis=1))
        if (near == best).all():
            return best
        best = near


def sketch_links(sets: DataFrame, similarity: float, recall: float) -> DataFrame:
    """Links between the likely similar of ``sets`` (node, sketch, sample), from repeated runs.

    A large bucket whose sets are mostly similar is linked as a whole. Any other is split again,
    along two positions where that keeps the number of rows: sets of one template then part, while
    similar ones stay together on one of the paths.
    """
    runs = F.lit(list(range(runs_needed(similarity, recall)))).cast("array<long>")
    sketches, samples = sets.select("node", "sketch"), sets.select("node", "sample")
    start = sketches.withColumn("path", F.explode(runs)).withColumns({"before": F.lit(None).cast("long"), "second": F.lit(0.25)})
    waiting, compared, whole = split_paths(start), [], []
    for split in range(1, MAX_SPLITS + 1):
        paths = materialise(waiting.select("path", "node", "before"), "paths")
        sizes = materialise(paths.groupBy("path").agg(F.count("*").alias("size"), F.min("node").alias("first")).where("size > 1"), "path-sizes")
        last = split == MAX_SPLITS or not sizes.where(F.col("size") > BUCKET).take(1)
        compared.append(paths.join(sizes.where(F.lit(last) | (F.col("size") <= BUCKET)), "path").select("path", "node", "size"))
        if last:
            break
        large = paths.join(sizes.where(F.col("size") > BUCKET), "path")
        probe = large.where(F.pmod(F.xxhash64("path", "node"), F.col("size")) < PROBE).select("path", "node")
        large = large.join(materialise(alike_buckets(bucket_samples(probe, samples), similarity), "alike-buckets"), "path", "left")
        whole.append(large.where("alike and node != first").select(F.col("node").alias("a"), F.col("first").alias("b")))
        kept = F.coalesce(F.col("size") / F.col("before"), F.lit(1.0))
        further = large.where("not coalesce(alike, false)").withColumn("second", F.greatest(F.lit(0.25), 1 / kept - 1))
        further = further.join(likely_members(sketches, "node", further), "node")
        waiting = split_paths(further.select("path", "node", "sketch", "second", F.col("size").alias("before")))
    # a bucket of several blocks is compared in every pair of them, a small one at once
    blocks = F.ceil(F.col("size") / BUCKET).cast("int")
    own = F.pmod(F.xxhash64("node", "path"), blocks).cast("int")
    met = reduce(DataFrame.unionByName, compared).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    met = met.select(F.xxhash64("path", F.least("own", "other"), F.greatest("own", "other")).alias("path"), "node")
    found = similar_in_buckets(bucket_samples(materialise(met, "buckets"), samples), similarity)
    return reduce(DataFrame.unionByName, whole, found)


def exact_links(docs: DataFrame, groups: DataFrame, similarity: float) -> DataFrame:
    """Compare the texts of each component of ``groups`` (node, component, copies) exactly.

    Returns node, target (a node of its similar ones, or itself) and links, the number of similar
    documents with another text. A component of more than ``BLOCK`` sets is compared block by
    block, each pair of blocks in a task of its own; pairs are counted and not returned.
    """
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    placed = groups.join(sizes, "component").withColumn("own", block)
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), F.col("text").cast("binary").alias("text"))
    meeting = (
        likely_members(texts, "node", groups).join(placed, "node")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
    )

    def compare(table: pa.Table) -> pa.Table:
        nodes, copies, own = (table.column(c).to_numpy() for c in ("node", "copies", "own"))
        sets = [shingles(text.as_py()) for text in table.column("text")]
        sizes = np.array([len(s) for s in sets])
        common = common_members(sets)
        alike = common * (1 + similarity) >= similarity * (sizes[:, None] + sizes) - 1e-3
        if table.column("low")[0] != table.column("high")[0]:  # pairs within a block are counted elsewhere
            alike &= own[:, None] != own
        np.fill_diagonal(alike, False)
        links = alike @ copies
        return pa.table({"node": nodes, "target": component_of(alike, nodes), "links": links})

    return meeting.select("component", "low", "high", "node", "copies", "own", "text").groupBy("component", "low", "high").applyInArrow(
        compare, "node long, target long, links long"
    )


def join_similar(docs: DataFrame, similarity: float = 0.8, recall: float = 0.999) -> DataFrame:
    """Near-duplicate classes of ``docs`` (doc_id, text): doc_id, class_id and n_links per row.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least
    ``similarity``; ``n_links`` counts a document's links, copies included. A class is all that
    links connect, named by its smallest doc_id. A text without words is linked to nothing. A
    repeated row counts as a copy. Rows without a doc_id should not occur; they join no class.
    """
    sets = materialise(text_sets(docs), "text-sets")
    known = sets.where("doc_id is not null and set_id is not null")
    classes = materialise(known.groupBy("set_id").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies")), "text-classes")
    sketches = known.select(F.col("doc_id").alias("node"), "set_id", "sketch", "sample").join(classes, ["node", "set_id"])
    nodes = materialise(sketches.select("node", "sketch", "sample").dropDuplicates(["node"]), "sketches")
    near = connected_components(sketch_links(nodes, similarity, recall))
    groups = materialise(near.join(classes.select("node", "copies"), "node"), "near-groups")
    exact = materialise(exact_links(docs, groups, similarity), "exact-links")
    joined = connected_components(exact.select(F.col("node").alias("a"), F.col("target").alias("b")))
    links = exact.groupBy("node").agg(F.sum("links").alias("links"))
    named = classes.join(links, "node", "left").join(joined, "node", "left").select(
        "set_id",
        F.coalesce("component", "node").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("class_id", "doc_id"))
    return sets.select("doc_id", "set_id").join(named, "set_id", "left").select(
        "doc_id", own.alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")
    )


def drop_near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` with one document of each near-duplicate class, that with the smallest doc_id.

    Rows that share a doc_id stay or go together.
    """
    spare = join_similar(docs, similarity).where("doc_id != class_id").select("doc_id").distinct()
    return docs.join(spare, "doc_id", "left_anti").select(docs.columns)
