"""Token sequences of equal length in Arrow stream files.

The ids of all documents, in ascending ``doc_id`` order, form one stream. Each range of
documents becomes one file whose record batches hold fixed-size lists: ``ids`` (unsigned 16-bit)
and ``mask`` (false only behind the file's last id). A reader maps a file into memory and takes
sequence k without copying or parsing. A second file lists the range's documents in order.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit.llm.shared import materialise, one_per_task, shared_files
from churnkit.llm.tokens import encoder, share_tokenizer

BATCH_SEQUENCES = 256
DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64())])


def sequence_schema(length: int) -> pa.Schema:
    return pa.schema([("ids", pa.list_(pa.uint16(), length)), ("mask", pa.list_(pa.bool_(), length))])


class SequenceWriter:
    """Cuts a stream of ids into sequences of ``length`` and writes them batch by batch."""

    def __init__(self, sink, length: int):
        self.schema, self.length = sequence_schema(length), length
        self.stream = pa.ipc.new_stream(sink, self.schema)
        self.waiting: list[np.ndarray] = []
        self.n_waiting = 0

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= self.length * BATCH_SEQUENCES:
            joined = np.concatenate(self.waiting)
            full = len(joined) // self.length * self.length
            self._write(joined[:full], full)
            self.waiting, self.n_waiting = [joined[full:]], len(joined) - full

    def close(self) -> None:
        if self.n_waiting:
            joined = np.concatenate(self.waiting)
            self._write(np.pad(joined, (0, -len(joined) % self.length)), len(joined))
        self.stream.close()

    def _write(self, ids: np.ndarray, n_real: int) -> None:
        for at in range(0, len(ids), self.length * BATCH_SEQUENCES):
            part = ids[at:at + self.length * BATCH_SEQUENCES]
            mask = np.arange(at, at + len(part)) < n_real
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (part, mask)]
            self.stream.write_batch(pa.record_batch(lists, schema=self.schema))


def write_sequences(
    docs: DataFrame, folder: str, tokenizer: str | None = None, length: int = 2048, end_id: int = 1
) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into sequence files and return the list of files.

    The list has a row per file pair: part, sequences_file, documents_file, n_documents,
    n_tokens, and start (ids in earlier files). Only files in the list count: a task that is
    repeated writes new ones. Null texts are empty; documents that share an id follow each other
    in text order; a null id comes first. No documents: no files. Other columns are ignored.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        encode, (files, path) = encoder(shared, end_id).encode, shared_files(folder)
        files.create_dir(path, recursive=True)
        part = TaskContext.get().partitionId()
        name = f"{path}/part-{part:06d}-{uuid.uuid4().hex}"
        n_documents = n_tokens = 0
        with files.open_output_stream(f"{name}.arrows") as sink, files.open_output_stream(f"{name}.documents.arrows") as index:
            writer, documents = SequenceWriter(sink, length), pa.ipc.new_stream(index, DOCUMENTS)
            for batch in (b for some in ((first,), batches) for b in some):
                counts = []
                for text in batch.column("text"):
                    ids = encode(text.as_py())
                    writer.add(ids)
                    counts.append(len(ids))
                documents.write_batch(pa.record_batch([batch.column("doc_id"), pa.array(counts, pa.int64())], schema=DOCUMENTS))
                n_documents, n_tokens = n_documents + len(counts), n_tokens + sum(counts)
            writer.close()
            documents.close()
        row = [part, f"{name}.arrows", f"{name}.documents.arrows", n_documents, n_tokens]
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row], names=["part", "sequences_file", "documents_file", "n_documents", "n_tokens"])

    ordered = (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    files = materialise(
        ordered.mapInArrow(write, "part long, sequences_file string, documents_file string, n_documents long, n_tokens long"),
        "sequence-files",
    )
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))


def read_documents(files: DataFrame, folder: str) -> DataFrame:
    """Read sequence files back: doc_id, start, n_tokens and ids_crc32 of every document.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is taken over the ids as
    little-endian unsigned 32-bit integers.
    """

    def ids_of(stream) -> Iterator[np.ndarray]:
        for batch in stream:
            ids, mask = (batch.column(k).flatten().to_numpy(zero_copy_only=False) for k in (0, 1))
            yield ids if mask[-1] else ids[mask]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = shared_files(folder)
        for row in (r for b in batches for r in b.to_pylist()):
            start = row["start"]
            with store.open_input_file(row["sequences_file"]) as data, store.open_input_file(row["documents_file"]) as index:
                stream, ids = ids_of(pa.ipc.open_stream(data)), np.empty(0, "<u2")
                for documents in pa.ipc.open_stream(index):
                    starts, sums = [], []
                    for n in documents.column("n_tokens").to_pylist():
                        starts.append(start)
                        start, crc = start + n, 0
                        while n:
                            ids = ids if len(ids) else next(stream)
                            crc = zlib.crc32(ids[:n].astype("<u4").tobytes(), crc)
                            n, ids = n - len(ids[:n]), ids[n:]
                        sums.append(crc)
                    yield pa.RecordBatch.from_arrays(
                        [documents.column("doc_id"), pa.array(starts, pa.int64()), documents.column("n_tokens"), pa.array(sums, pa.int64())],
                        names=["doc_id", "start", "n_tokens", "ids_crc32"],
                    )

    return one_per_task(files).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
