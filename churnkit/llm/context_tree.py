"""Text scores by context-tree weighting over the bytes of texts.

A byte is predicted bit by bit. Every bit has, for each context of 0 to 6 preceding bytes of its
text, a Krichevsky-Trofimov estimate from the corpus; context-tree weighting mixes the estimates
of all depths by how well they would have coded the corpus. Contexts run on from word to word, so
the order of words counts. A text's score is the sum over its words, each closed by a blank, and
its end.

Texts are read once, in chunks that keep each distinct word and context once. Corpus-wide counts
and scores are looked up for those and not for every occurrence. A chunk's contexts travel in
packed slices, one for each two latest bytes, and its words in one for each part of their hashes. Its texts
stay in a file of their own, which the task that scores them reads.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.llm.shared import materialise, shared_files
from churnkit.llm.words import blank_words
from churnkit.session import work_dir

DEPTH = 6
CHUNK_TOKENS = 5_000_000
BLOCK_TOKENS = 250_000
GROUP_CONTEXTS = 100_000
END = b"\n"
HALF = np.log(0.5)
#: Slices of different chunks that are unpacked at a time.
SLICES = 50
#: Parts that all words are dealt into by hash; the words of one part are counted together.
WORD_PARTS = 1024


def log_gamma(x: np.ndarray) -> np.ndarray:
    """log Gamma for x >= 0.5: Stirling's series eight steps up, then back."""
    steps = sum(np.log(x + k) for k in range(8))
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - steps


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives to so many zeros and ones."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - np.log(np.pi) - log_gamma(zeros + ones + 1)


def closed_words(words: list[bytes]) -> pa.LargeBinaryArray:
    """Words that stand alone or joined by blanks, each closed by a blank."""
    letters = b" ".join(words) + b" "
    ends = np.append(0, np.flatnonzero(np.frombuffer(letters, np.uint8) == 32) + 1)
    return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(letters)])


def ends_and_letters(closed: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Where each of the ``closed`` words begins and the last ends, and the letters of all."""
    _, ends, letters = closed.buffers()
    ends = np.frombuffer(ends, np.int64)[:len(closed) + 1]
    return ends, np.frombuffer(letters, np.uint8)[:ends[-1]]


def word_contexts(words: list[bytes] | pa.LargeBinaryArray, starts: Sequence[int] = (0,)) -> tuple[np.ndarray, np.ndarray]:
    """A key per byte of all words, each closed by a blank, and the byte's word.

    ``starts`` has the number of each text's first word. A key has the preceding bytes of the text,
    be they of the same word or not, the latest in the highest place, then the byte. An array of
    words has their closing blanks already.
    """
    ends, letters = ends_and_letters(closed_words(words) if isinstance(words, list) else words)
    letters = np.append(np.zeros(8, np.uint8), letters)
    # the eight bytes before, read as a little-endian number, have the latest in the highest place
    keys = np.ndarray(len(letters) - 8, "<u8", letters, strides=(1,)) >> 8 * (8 - DEPTH)
    keys <<= 8
    keys |= letters[8:]
    keys = keys.view(np.int64)
    first = ends[np.asarray(starts)]
    for k in range(DEPTH):  # a text's first bytes have only k bytes before them
        at = first + k
        keys[at[at < len(keys)]] &= -1 << 8 * (DEPTH + 1 - k) | 255
    return keys, np.repeat(np.arange(len(ends) - 1, dtype=np.int32), np.diff(ends))


def blocks(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Texts of so many tokens in blocks of about ``BLOCK_TOKENS``, with at most ``most`` texts."""
    ends, first = np.cumsum(sizes), 0
    while first < len(sizes):
        full = int(np.searchsorted(ends, ends[first] - sizes[first] + BLOCK_TOKENS))
        last = min(max(full, first + 1), first + most, len(sizes))
        yield slice(first, last)
        first = last


def marked_contexts(keys: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct contexts of ``keys``, ascending, where each begins among all, and the marks of all.

    Every key has a mark from 0 to 255.
    """
    marked = keys.view(np.uint64) << 8
    marked |= marks
    marked.sort()
    marks = marked.astype(np.uint8)
    marked >>= 8
    begins = np.flatnonzero(np.append(True, marked[1:] != marked[:-1]))
    return marked[begins].view(np.int64), begins, marks


def added_up(counts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Several lists of distinct contexts and their counts as one, ascending."""
    contexts = np.concatenate([c for c, _ in counts])
    order = np.argsort(contexts, kind="stable")  # merges lists that are ascending
    contexts = contexts[order]
    begins = np.flatnonzero(np.append(True, contexts[1:] != contexts[:-1])[:len(contexts)])
    contexts = contexts[begins]
    n = np.concatenate([n for _, n in counts])[order]
    return contexts, np.add.reduceat(n, begins) if len(begins) else n


def compressed(data: bytes) -> bytes:
    """The length of ``data`` in eight bytes, then ``data`` in Zstandard's format."""
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def decompressed(data: bytes) -> bytes:
    return pa.decompress(memoryview(data)[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)


def packed(numbers: np.ndarray) -> bytes:
    """Compressed numbers, all their first bytes before all second ones: the high bytes are much alike."""
    return compressed(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes())


def unpacked(data: bytes, kind: type = np.int64) -> np.ndarray:
    places = np.frombuffer(decompressed(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.frombuffer(places.T.tobytes(), kind)


def packed_ascending(numbers: np.ndarray) -> bytes:
    """Ascending numbers as their packed differences, which are small."""
    return packed(np.diff(numbers, prepend=0))


def unpacked_ascending(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data))


def packed_words(words: list[bytes]) -> bytes:
    """Words without blanks, compressed."""
    return compressed(b" ".join(words))


def unpacked_words(data: bytes) -> list[bytes]:
    return decompressed(data).split(b" ")


def numbered_words(texts: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
    """The words of ``texts``, which blanks join, as numbers of the distinct words, and these."""
    coded = closed_words(texts).dictionary_encode()
    return coded.indices.to_numpy().view(np.uint32), ends_and_letters(coded.dictionary)[1].tobytes()[:-1].split(b" ")


def by_part(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The places of words ordered by their part, the parts that occur, and where each begins."""
    part = np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % WORD_PARTS
    order = np.argsort(part, kind="stable")
    return order, *np.unique(part[order], return_index=True)


def context_slices(texts: list[bytes], sizes: np.ndarray, learned: np.ndarray) -> tuple[np.ndarray, list[bytes], list[bytes]]:
    """The latest two bytes of the contexts of ``texts``, and for each the packed contexts and their counts.

    Texts have ``sizes`` words each, joined by blanks. Only ``learned`` texts are counted.
    """
    found = []
    for block in blocks(sizes, len(sizes)):
        own = sizes[block]
        keys, word = word_contexts(texts[block], np.cumsum(own) - own)
        contexts, begins, marks = marked_contexts(keys, np.repeat(learned[block], own)[word])
        del keys, word  # not needed while lists are added up
        found.append((contexts, np.add.reduceat(marks, begins, dtype=np.int64)))
        while len(found) > 1 and len(found[-2][0]) < 2 * len(found[-1][0]):  # of like size, so that each is merged few times
            found.append(added_up([found.pop(), found.pop()]))
    contexts, seen = added_up(found)
    del found
    latest, at = np.unique(contexts >> 8 * (DEPTH - 1), return_index=True)
    return latest, [packed_ascending(x) for x in np.split(contexts, at[1:])], [packed(x) for x in np.split(seen, at[1:])]


def chunk_texts(docs: DataFrame, chunk_tokens: int = CHUNK_TOKENS) -> DataFrame:
    """Documents in chunks: their tokens as numbers of the chunk's distinct words.

    Also counts how often each distinct word and context occurs in the chunk's training texts: all
    but those whose ``crc32(doc_id)`` leaves 1 when divided by 5. Words and their counts are packed in
    slices of the same ``part``, contexts and their counts ``seen`` in slices with the same ``latest``
    two bytes.
    """
    types = {
        "chunk": pa.int64(), "doc_ids": pa.list_(pa.int64()), "held_out": pa.list_(pa.bool_()), "sizes": pa.list_(pa.int64()),
        "tokens": pa.binary(), "words": pa.binary(),
        "part": pa.list_(pa.int64()), "part_words": pa.list_(pa.binary()), "counts": pa.list_(pa.binary()),
        "latest": pa.list_(pa.int64()), "contexts": pa.list_(pa.binary()), "seen": pa.list_(pa.binary()),
    }

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), count()
        doc_ids, texts, sizes, n_tokens = [], [], [], 0

        def chunk() -> pa.RecordBatch:
            held = [d is not None and zlib.crc32(str(d).encode()) % 5 == 1 for d in doc_ids]
            learned = ~np.array(held)
            contexts = context_slices(texts, np.array(sizes), learned)  # first, as they need most memory
            tokens, words = numbered_words(texts)
            counts = np.bincount(tokens[np.repeat(learned, sizes)], minlength=len(words))
            order, part_of, at = by_part(words)
            own_parts = np.split(order, at[1:])
            part_words = [packed_words([words[k] for k in own.tolist()]) for own in own_parts]
            row = [
                part << 32 | next(number), doc_ids, held, sizes, packed(tokens), packed_words(words),
                part_of, part_words, [packed(counts[own]) for own in own_parts], *contexts,
            ]
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types.values(), strict=True)], names=list(types))

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                words = [*blank_words(text.as_py()), END]
                texts.append(b" ".join(words))
                doc_ids.append(doc_id)
                sizes.append(len(words))
                n_tokens += len(words)
                if n_tokens >= chunk_tokens:
                    yield chunk()
                    doc_ids, texts, sizes, n_tokens = [], [], [], 0
        if doc_ids:
            yield chunk()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        read,
        "chunk long, doc_ids array<long>, held_out array<boolean>, sizes array<long>, tokens binary, words binary, "
        "part array<long>, part_words array<binary>, counts array<binary>, latest array<long>, contexts array<binary>, seen array<binary>",
    )


class Subtrees:
    """The context trees of all 255 bits of a byte, from two bytes of context downwards.

    ``keys`` are distinct context keys, ``counts`` how often each was seen. All keys that share
    their latest two bytes are there, so every tree below them is whole.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self.keys, self.counts = keys, counts
        self.latest = keys >> 8 * DEPTH

    def bits(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For each of a byte's bits: node and bit by key; then of the depth-2 context, by key:
        the prediction of the bit and whether it was ever seen; and for each such context its
        latest byte, node, zeros, ones and weighted log probability."""
        letter = self.keys & 255
        for level in range(8):
            node, bit = 1 << level | letter >> (8 - level), letter >> (7 - level) & 1
            below = prediction = seen = None
            for depth in range(DEPTH, 1, -1):
                state = self.keys >> 8 * (DEPTH + 1 - depth) << 8 | node
                names, at = np.unique(state, return_inverse=True)
                ones = np.bincount(at, self.counts * bit, len(names))
                total = np.bincount(at, self.counts, len(names))
                own = log_estimate(total - ones, ones)
                chance = (np.where(bit, ones[at], (total - ones)[at]) + 0.5) / (total[at] + 1)
                if below is None:
                    weighted, prediction = own, chance
                else:
                    first = np.unique(below[0], return_index=True)[1]
                    split = np.bincount(at[first], below[1], len(names))
                    weighted = np.logaddexp(HALF + own, HALF + split)
                    stop = np.exp(HALF + own - weighted)[at]
                    prediction = np.where(seen, stop * chance + (1 - stop) * prediction, chance)
                below, seen = (at, weighted), total[at] > 0
            yield node, bit, prediction, seen, np.stack([names >> 16, names & 255, total - ones, ones, weighted])


def by_latest_bytes(contexts: DataFrame) -> DataFrame:
    """Add a group number that is equal for contexts with the same latest two bytes.

    Groups have about ``GROUP_CONTEXTS`` contexts, so there are more of them for more contexts.
    """
    groups = contexts.count() // GROUP_CONTEXTS + 1
    return contexts.withColumn("group", F.pmod(F.xxhash64(F.shiftright("context", 8 * (DEPTH - 1))), F.lit(groups)))


def tree_top(contexts: DataFrame) -> dict[str, np.ndarray]:
    """Of ``contexts`` (context, n, group): chances of a one and stopping weights at depth 1 (by latest byte and bit) and 0 (by bit)."""

    def summary(table: pa.Table) -> pa.Table:
        trees = Subtrees(*(table.column(c).to_numpy() for c in ("context", "n")))
        rows = np.concatenate([x[4] for x in trees.bits()], axis=1)
        return pa.table([*rows[:2].astype(np.int64), *rows[2:]], names=["byte", "node", "zeros", "ones", "weighted"])

    parts = contexts.groupBy("group").applyInArrow(summary, "byte long, node long, zeros double, ones double, weighted double")
    rows = parts.groupBy("byte", "node").agg(F.sum("zeros"), F.sum("ones"), F.sum("weighted")).collect()  # at most 256 x 255
    byte, node, zeros, ones, below = np.array(rows, float).reshape(-1, 5).T
    at = byte.astype(int), node.astype(int)
    top = {k: np.full((256, 256), 0.5) for k in ("one_1", "stop_1")}

    def mix(zeros: np.ndarray, ones: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        own = log_estimate(zeros, ones)
        weighted = np.logaddexp(HALF + own, HALF + below)
        return (ones + 0.5) / (zeros + ones + 1), np.exp(HALF + own - weighted), weighted

    top["one_1"][at], top["stop_1"][at], weighted = mix(zeros, ones, below)
    sums = [np.bincount(at[1], x, 256) for x in (zeros, ones, weighted)]
    top["one_0"], top["stop_0"], _ = mix(*sums)
    top["seen_1"] = np.zeros((256, 256), bool)
    top["seen_1"][at] = zeros + ones > 0
    return top


def context_scores(contexts: DataFrame) -> DataFrame:
    """context and score, the log10 probability of its byte, for counted ``contexts`` (context, n)."""
    contexts = by_latest_bytes(contexts)
    top = contexts.sparkSession.sparkContext.broadcast(tree_top(contexts))

    def scores(table: pa.Table) -> pa.Table:
        trees, t = Subtrees(*(table.column(c).to_numpy() for c in ("context", "n"))), top.value
        total = np.zeros(len(trees.keys))
        for node, bit, chance, seen, _ in trees.bits():
            for depth, at in ((1, (trees.latest, node)), (0, node)):
                one, stop = t[f"one_{depth}"][at], t[f"stop_{depth}"][at]
                own = np.where(bit, one, 1 - one)
                chance = np.where(seen, stop * own + (1 - stop) * chance, own)
                seen = t["seen_1"][trees.latest, node]
            total += np.log10(chance)
        return pa.table({"context": trees.keys, "score": total})

    return contexts.groupBy("group").applyInArrow(scores, "context long, score double")


def count_words(slices: DataFrame) -> DataFrame:
    """chunk, part and the packed ``totals`` of a slice's words over all ``slices`` (chunk, part, part_words, counts).

    ``n_distinct`` adds up to the number of distinct words that training texts have.
    """

    def add_up(table: pa.Table) -> pa.Table:
        words = [unpacked_words(x) for x in table.column("part_words").to_pylist()]
        coded = pa.array(chain.from_iterable(words), pa.binary()).dictionary_encode()
        word, counts = coded.indices.to_numpy(), np.concatenate([unpacked(x) for x in table.column("counts").to_pylist()])
        total = np.zeros(len(coded.dictionary), np.int64)
        np.add.at(total, word, counts)
        own = np.split(total[word], np.cumsum([len(w) for w in words])[:-1])
        n_distinct = [np.count_nonzero(total), *[0] * (len(words) - 1)]
        return table.select(["chunk", "part"]).append_column("totals", pa.array(map(packed, own), pa.binary())).append_column(
            "n_distinct", pa.array(n_distinct, pa.int64()))

    return slices.groupBy("part").applyInArrow(add_up, "chunk long, part long, totals binary, n_distinct long")


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, pa.Scalar]]:
    return ({c: b.column(c)[k] for c in b.schema.names} for b in batches for k in range(b.num_rows))


def count_contexts(slices: DataFrame) -> DataFrame:
    """context and n, its count over the ``slices`` (latest, contexts, seen) of all chunks."""

    def add_up(table: pa.Table) -> pa.Table:
        total = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for k in range(0, table.num_rows, SLICES):
            some = table.slice(k, SLICES)
            contexts, seen = (some.column(c).to_pylist() for c in ("contexts", "seen"))
            total = added_up([total, *zip(map(unpacked_ascending, contexts), map(unpacked, seen), strict=True)])
        return pa.table(dict(zip(("context", "n"), total, strict=True)))

    return slices.select("latest", "contexts", "seen").groupBy("latest").applyInArrow(add_up, "context long, n long")


def slice_scores(slices: DataFrame, scores: DataFrame) -> DataFrame:
    """chunk and ``slices``: latest, contexts and the ``scores`` (context, score) of these contexts."""

    def look_up(own: pa.Table, values: pa.Table) -> pa.Table:
        contexts, score = (values.column(c).to_numpy() for c in ("context", "score"))
        order = np.argsort(contexts)
        contexts, score = contexts[order], score[order].astype(np.float32)
        found = [packed(score[np.searchsorted(contexts, unpacked_ascending(x))]) for x in own.column("contexts").to_pylist()]
        return own.append_column("scores", pa.array(found, pa.binary()))

    by_bytes = scores.withColumn("latest", F.shiftright("context", 8 * (DEPTH - 1))).groupBy("latest")
    found = slices.select("chunk", "latest", "contexts").groupBy("latest").cogroup(by_bytes).applyInArrow(
        look_up, "chunk long, latest long, contexts binary, scores binary")
    return found.groupBy("chunk").agg(F.collect_list(F.struct("latest", "contexts", "scores")).alias("slices"))


def word_totals(words: list[bytes], slices: list[dict]) -> np.ndarray:
    """The corpus-wide count of each of a chunk's words, from the ``slices`` (part, totals) of the chunk."""
    totals = np.empty(len(words), np.int64)
    totals[by_part(words)[0]] = np.concatenate([unpacked(x["totals"]) for x in sorted(slices, key=lambda x: x["part"])])
    return totals


def summed_scores(words: list[bytes], tokens: list[np.ndarray], slices: list[dict]) -> np.ndarray:
    """The score of every text of a chunk, from the scores of the chunk's contexts."""
    slices = sorted(slices, key=lambda x: x["latest"])
    contexts = np.concatenate([unpacked_ascending(x["contexts"]) for x in slices])
    scores = np.concatenate([unpacked(x["scores"], np.float32) for x in slices])
    total, words = [], closed_words(words)
    for block in blocks(np.array([len(t) for t in tokens]), 256):
        own = tokens[block]
        sizes = np.array([len(t) for t in own])
        keys, word = word_contexts(words.take(pa.array(np.concatenate(own))), np.cumsum(sizes) - sizes)
        distinct, begins, text = marked_contexts(keys, np.repeat(np.arange(len(own), dtype=np.uint8), sizes)[word])
        each = np.repeat(scores[np.searchsorted(contexts, distinct)], np.diff(begins, append=len(text)))
        total.append(np.bincount(text, each, len(own)))
    return np.concatenate(total)


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every document of ``docs`` (doc_id, text) with a model learned from four fifths of them.

    Returns doc_id, held_out, n_tokens (words and the end), n_known (tokens that training texts
    have), train_tokens, base_score (smoothed word frequencies) and score, both as log10
    probability. A null text is empty. A row without doc_id is a training text.
    """
    folder, made = work_dir(docs.sparkSession, "text-chunks"), chunk_texts(docs)
    made.write.option("maxRecordsPerFile", 1).parquet(folder)
    chunks = docs.sparkSession.read.schema(made.schema).parquet(folder)
    word_slices = chunks.select("chunk", F.inline(F.arrays_zip("part", "part_words", "counts")))
    words = materialise(count_words(word_slices), "word-counts")
    n_distinct = words.agg(F.sum("n_distinct")).first()[0] or 0
    texts = chunks.select(F.inline(F.arrays_zip("held_out", "sizes")))
    train_tokens = texts.where(~F.col("held_out")).agg(F.sum("sizes")).first()[0] or 0
    slices = chunks.select("chunk", F.inline(F.arrays_zip("latest", "contexts", "seen")))
    contexts = materialise(count_contexts(slices), "context-counts")
    totals = words.groupBy("chunk").agg(F.collect_list(F.struct("part", "totals")).alias("totals"))
    found = totals.join(slice_scores(slices, context_scores(contexts)), "chunk")
    names = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = shared_files(folder)
        for found in rows_of(batches):
            texts = pq.read_table(f"{path}/{found['file']}", filesystem=files, columns=["doc_ids", "held_out", "sizes", "tokens", "words"])
            row = {c: texts.column(c)[0] for c in texts.column_names}
            words = unpacked_words(row["words"].as_py())
            n = word_totals(words, found["totals"].as_py())
            base = np.log10((n + 0.5) / (train_tokens + 0.5 * (n_distinct + 1)))
            tokens, sizes = unpacked(row["tokens"].as_py(), np.uint32), row["sizes"].values.to_numpy()
            starts = np.cumsum(sizes) - sizes
            known, base = (np.add.reduceat(x[tokens], starts) for x in ((n > 0).astype(np.int64), base))
            scores = summed_scores(words, np.split(tokens, starts[1:]), found["slices"].as_py())
            columns = [row["doc_ids"].values, row["held_out"].values, *map(pa.array, (sizes, known, np.full(len(sizes), train_tokens), base, scores))]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    file = F.substring_index(F.input_file_name(), "/", -1).alias("file")
    return chunks.select("chunk", file).join(found, "chunk").mapInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
