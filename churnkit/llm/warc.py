"""Legacy ARC archives converted to WARC, and WARC archives written and read.

An ARC file opens with a version block that names the fields of its record header lines; a
record is such a line and as many bytes as its last field declares. Each becomes a WARC record
with a synthesised identifier, time stamp, type and digest. Of records with equal payloads one
stays a response, the others become revisits without a payload.
"""

from __future__ import annotations

import gzip
import uuid
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.llm.shared import materialise, one_per_task, shared_files

#: Fields of record header lines by version of the archive.
ARC_FIELDS = {
    1: ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"],
    2: [
        "URL", "IP-address", "Archive-date", "Content-type", "Result-code",
        "Checksum", "Location", "Offset", "Filename", "Archive-length",
    ],
}
#: HTTP header by which records are numbered; of equal payloads the smallest number is kept.
NUMBER_HEADER = "X-Record-Number"
RECORDS = (
    "record_id string, warc_type string, uri string, date string, ip string, number long, "
    "http_header binary, payload binary, payload_bytes long, payload_digest string"
)


def digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def header_values(header: bytes) -> dict[str, str]:
    """Named header lines with lower-case names; lines without a colon are skipped."""
    pairs = (line.partition(b":") for line in header.splitlines())
    return {k.decode("latin-1").strip().lower(): v.decode("utf-8", "replace").strip() for k, colon, v in pairs if colon}


def arc_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, header fields and body of every record behind an ARC file's version block.

    The file may be compressed by gzip, as a whole or record by record. Raises ValueError for an
    unknown version, a header line without all fields, or a body that is shorter than declared.
    """
    if content[:2] == b"\x1f\x8b":
        content = gzip.decompress(content)
    at, fields = 0, ARC_FIELDS[1]
    while at < len(content):
        if content[at:at + 1] in (b"\n", b"\r"):
            at += 1
            continue
        end = content.find(b"\n", at)
        line = content[at:end if end >= 0 else len(content)].decode("utf-8", "replace").rstrip("\r")
        names = ARC_FIELDS[1] if line.startswith("filedesc://") else fields
        values = line.rsplit(" ", len(names) - 1)  # a URL may hold blanks
        if len(values) != len(names) or not values[-1].isdigit():
            raise ValueError(f"no record header at byte {at}: {line[:100]}")
        start, length = end + 1, int(values[-1])
        body = content[start:start + length]
        if len(body) != length:
            raise ValueError(f"the record at byte {at} is cut off")
        if line.startswith("filedesc://"):
            version = int(body.split(None, 1)[0])
            if version not in ARC_FIELDS:
                raise ValueError(f"unknown archive version {version}")
            fields = ARC_FIELDS[version]
        else:
            yield at, dict(zip(names, values, strict=True)), body
        at = start + length


def warc_date(date: str) -> str:
    """An ARC date of 4 to 14 digits as an ISO time stamp; missing parts are their smallest."""
    full = date + "00000101000000"[len(date):]
    return f"{full[:4]}-{full[4:6]}-{full[6:8]}T{full[8:10]}:{full[10:12]}:{full[12:14]}Z"


def convert_archives(archives: DataFrame) -> DataFrame:
    """The records of ARC files as WARC records with their payloads.

    ``archives`` has a row per file: archive (its name) and content. A body that starts with an
    HTTP status line is a response, whose payload follows the HTTP header; any other is a
    resource and all payload. Null or empty files have no records.
    """
    names = [c.split()[0] for c in RECORDS.split(", ")]

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive, content in ((a.as_py(), c.as_py()) for b in batches for a, c in zip(*b.columns, strict=True)):
            rows = []
            for offset, fields, body in arc_records(content or b""):
                header, payload, kind = b"", body, "resource"
                if body.startswith(b"HTTP/"):
                    header, _, payload = body.partition(b"\r\n\r\n")
                    kind = "response"
                number = header_values(header).get(NUMBER_HEADER.lower(), "")
                name = uuid.uuid5(uuid.NAMESPACE_URL, f"{archive}#{offset} {fields['URL']}")
                rows.append((
                    f"<urn:uuid:{name}>", kind, fields["URL"], warc_date(fields["Archive-date"]), fields["IP-address"],
                    int(number) if number.isdigit() else None, header, payload, len(payload), digest(payload),
                ))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    types = [{"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[c.split()[1]] for c in RECORDS.split(", ")]
    return archives.select("archive", "content").mapInArrow(convert, RECORDS)


def mark_revisits(records: DataFrame) -> DataFrame:
    """Turn all but the first record of equal payloads into revisits of it.

    The first has the smallest number, then identifier. Adds refers_to, the identifier of the
    record that a revisit repeats. Payloads that make up more than a thousandth of all records, of
    which there are at most a thousand, stay where they are; only rarer ones are moved for the join.
    """
    order = F.struct(F.coalesce("number", F.lit((1 << 63) - 1)).alias("number"), F.col("record_id").alias("first_id"))
    groups = records.groupBy("payload_digest").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("n"))
    groups = materialise(groups.select("payload_digest", "first.first_id", "n"), "payload-groups")
    frequent = F.col("n") * 1000 > (groups.agg(F.sum("n")).first()[0] or 0)
    common = F.broadcast(groups.where(frequent).drop("n"))
    rare = records.join(common, "payload_digest", "left_anti").join(groups.where(~frequent).drop("n"), "payload_digest")
    repeats = F.col("record_id") != F.col("first_id")
    return (
        records.join(common, "payload_digest").unionByName(rare)
        .withColumn("refers_to", F.when(repeats, F.col("first_id")))
        .withColumn("warc_type", F.when(repeats, "revisit").otherwise(F.col("warc_type")))
        .withColumn("payload", F.when(~repeats, F.col("payload")))
        .drop("first_id")
    )


def warc_record(row: dict) -> bytes:
    """One WARC 1.1 record; the named fields of missing values are left out."""
    http = row["http_header"] + b"\r\n\r\n" if row["http_header"] else b""
    block = http + (row["payload"] or b"")
    fields = {
        "WARC-Type": row["warc_type"],
        "WARC-Record-ID": row["record_id"],
        "WARC-Date": row["date"],
        "WARC-Target-URI": row["uri"],
        "WARC-IP-Address": row["ip"],
        "WARC-Payload-Digest": f"sha1:{row['payload_digest']}",
        "WARC-Payload-Length": row["payload_bytes"],  # an extension: a revisit has no payload to measure
        "WARC-Refers-To": row["refers_to"],
        "WARC-Profile": row["refers_to"] and "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response" if http else "application/octet-stream",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_warc(records: DataFrame, folder: str) -> DataFrame:
    """Write marked records to ``folder``, a file per task, and return the list of files.

    Every record is compressed by itself. Only files in the list count: a task that is repeated
    writes a new one.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b for b in batches if b.num_rows)
        first = next(batches, None)
        if first is None:
            return
        store, path = shared_files(folder)
        store.create_dir(path, recursive=True)
        name, n = f"{path}/part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(name, compression=None) as sink:
            for batch in (b for some in ((first,), batches) for b in some):
                for k in range(batch.num_rows):
                    sink.write(gzip.compress(warc_record(batch.slice(k, 1).to_pylist()[0]), 4, mtime=0))
                n += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([n])], names=["file", "n_records"])

    return materialise(records.mapInArrow(write, "file string, n_records long"), "warc-files")


def warc_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Named fields and block of every record of an uncompressed WARC stream."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        lines = iter(stream.readline, b"\r\n")
        fields = header_values(b"".join(lines))
        yield fields, stream.read(int(fields["content-length"]))


def read_warc(files: DataFrame, folder: str) -> DataFrame:
    """Read the listed WARC files: a row per record, with the payload measured where there is one."""
    names = ["record_id", "warc_type", "uri", "number", "payload_bytes", "payload_digest", "refers_to"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = shared_files(folder)
        for name in (x.as_py() for b in batches for x in b.column("file")):
            rows = []
            with store.open_input_stream(name, compression=None) as file, gzip.open(file) as stream:
                for fields, block in warc_records(stream):
                    is_http = fields["content-type"].startswith("application/http")
                    header, _, payload = block.partition(b"\r\n\r\n") if is_http else (b"", b"", block)
                    number = header_values(header).get(NUMBER_HEADER.lower())
                    size, sum_ = int(fields["warc-payload-length"]), fields["warc-payload-digest"].removeprefix("sha1:")
                    if fields["warc-type"] != "revisit":
                        size, sum_ = len(payload), digest(payload)
                    rows.append((
                        fields["warc-record-id"], fields["warc-type"], fields["warc-target-uri"],
                        int(number) if number else None, size, sum_, fields.get("warc-refers-to"),
                    ))
            types = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    return one_per_task(files).mapInArrow(
        read, "record_id string, warc_type string, uri string, number long, payload_bytes long, payload_digest string, refers_to string"
    )


def archive_round_trip(archives: DataFrame, folder: str) -> DataFrame:
    """Convert ARC files to WARC files in ``folder``, read those back, and resolve revisits.

    Returns the columns of ``read_warc`` with ``refers_to_number``, the number of the record that
    a revisit repeats.
    """
    converted = materialise(convert_archives(archives), "converted-records", "zstd")  # read for digests, then for payloads
    written = read_warc(write_warc(mark_revisits(converted), folder), folder)
    read_back = materialise(written, "warc-records")
    first = read_back.where("warc_type != 'revisit'").select(F.col("record_id").alias("refers_to"), F.col("number").alias("refers_to_number"))
    return read_back.join(first, "refers_to", "left")
