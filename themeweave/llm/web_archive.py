"""Converting legacy ARC web archives to WARC 1.1, and reading WARC archives.

An ARC file starts with a version block that says how many fields each record's header
line has: five in version 1, ten in version 2. The last field is the declared length of
the block, by which the next record is found; nothing is guessed from the content. For
every record the converter makes what WARC wants and ARC lacks: a record id (derived from
the record, so a repeated task gives the same one), an ISO timestamp, the record type and
a SHA-1 payload digest.

Records whose payloads are equal are written once: the one with the smallest number is the
``response``, the others are ``revisit`` records that refer to it.

Defined results: a record without a body has an empty payload, which counts as equal to
other empty ones. A header line with spaces in its URL is read from its right end. A
length that runs past the file or a payload that does not match its digest raises an error
rather than giving part of a record. An archive without records gives no rows.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from themeweave.llm.bit_filter import key_filter

#: The HTTP header by which a crawler numbers its captures.
NUMBER_HEADER = "X-Record-Number"
HEADER_FIELDS = {b"1": 5, b"2": 10}
#: Most records in one WARC file; a file is read back whole by one task.
RECORDS_PER_FILE = 4096
_BATCH_BYTES = 8 << 20

_CONVERTED = pa.schema(
    [
        ("record_no", pa.int64()), ("record_id", pa.string()), ("target_uri", pa.string()), ("captured_at", pa.string()),
        ("content_type", pa.string()), ("http_header", pa.binary()), ("payload", pa.binary()), ("payload_digest", pa.string()),
    ]
)
_CONVERTED_SQL = (
    "record_no bigint, record_id string, target_uri string, captured_at string, "
    "content_type string, http_header binary, payload binary, payload_digest string"
)


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as WARC digests are written."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def arc_records(archive: bytes) -> Iterator[tuple[list[bytes], bytes]]:
    """``(header fields, block)`` of each record after the version block."""
    at, fields = 0, 5
    first = True
    while at < len(archive):
        if archive[at : at + 1] == b"\n":  # between records
            at += 1
            continue
        end = archive.index(b"\n", at)
        header = archive[at:end].rsplit(b" ", fields - 1)
        length = int(header[-1])
        block = archive[end + 1 : end + 1 + length]
        if len(block) < length or len(header) != fields:
            raise ValueError(f"damaged record at byte {at}")
        at = end + 1 + length
        if first:
            fields = HEADER_FIELDS[block.split(b" ", 1)[0]]
            first = False
        else:
            yield header, block


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    head, blank, payload = block.partition(b"\r\n\r\n")
    return (head + blank, payload) if blank else (b"", block)


def _header_value(header: bytes, name: str) -> str | None:
    for line in header.split(b"\r\n"):
        key, colon, value = line.partition(b":")
        if colon and key.strip().lower() == name.lower().encode():
            return value.strip().decode("utf-8", "replace")
    return None


def _batched(rows: Iterator[dict], schema: pa.Schema, weight: str) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[weight] or b"") + 500
        if size >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def convert_arc(archives: DataFrame, content: str = "content") -> DataFrame:
    """One row per record of the ARC files in column ``content``, with all that a WARC
    record needs except its type."""

    def convert(batches):
        def rows():
            for batch in batches:
                for archive in batch.column(0):
                    for header, block in arc_records(archive.as_py() or b""):
                        http, payload = _split_http(block)
                        number = _header_value(http, NUMBER_HEADER)
                        digest, day = payload_digest(payload), header[2].decode().ljust(14, "0")
                        uri = header[0].decode("utf-8", "replace")
                        yield {
                            "record_no": int(number) if number else None,
                            "record_id": uuid.uuid5(uuid.NAMESPACE_URL, f"{uri} {day} {digest} {number}").urn,
                            "target_uri": uri,
                            "captured_at": f"{day[:4]}-{day[4:6]}-{day[6:8]}T{day[8:10]}:{day[10:12]}:{day[12:14]}Z",
                            "content_type": header[3].decode("utf-8", "replace"),
                            "http_header": http,
                            "payload": payload,
                            "payload_digest": digest,
                        }

        return _batched(rows(), _CONVERTED, "payload")

    return archives.select(content).mapInArrow(convert, _CONVERTED_SQL)


def mark_revisits(records: DataFrame) -> DataFrame:
    """Add ``refers_to``: the smallest ``record_no`` with the same payload, where that is
    another record, else null."""
    first = (
        records.groupBy("payload_digest")
        .agg(F.min("record_no").alias("first_no"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
        .select("payload_digest", "first_no")
        .checkpoint()
    )
    # Only payloads that may have a copy are shuffled to find its number.
    passes = key_filter(first.select(F.xxhash64("payload_digest").alias("key")), "key")
    shared = F.coalesce(passes(F.xxhash64("payload_digest")), F.lit(False))
    joined = records.where(shared).join(first, "payload_digest", "left")
    refers_to = F.when(F.col("first_no") < F.col("record_no"), F.col("first_no"))
    single = records.where(~shared).withColumn("refers_to", F.lit(None).cast("bigint"))
    return joined.withColumn("refers_to", refers_to).drop("first_no").unionByName(single)


def _record_text(revisit: Column) -> Column:
    """A whole WARC record but for its last line end, which the writer adds."""
    block = F.when(revisit, F.col("http_header")).otherwise(F.concat("http_header", "payload"))
    end = "\r\n"
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <"), "record_id", F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), "target_uri"),
        F.concat(F.lit("WARC-Date: "), "captured_at"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "payload_digest"),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.when(revisit, F.concat(F.lit("X-Refers-To-Number: "), F.col("refers_to").cast("string"))),
        F.concat(F.lit("X-Record-Number: "), F.col("record_no").cast("string")),
        F.concat(F.lit("X-Payload-Length: "), F.octet_length("payload").cast("string")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    ]
    head = F.concat(F.concat_ws(end, *lines), F.lit(end + end))
    return F.concat(head.cast("binary"), block, F.lit(end).cast("binary")).cast("string")


def write_warc(records: DataFrame, path: str) -> None:
    """Write the records of ``mark_revisits`` as WARC files into the new folder ``path``."""
    text = records.select(_record_text(F.col("refers_to").isNotNull()).alias("value"))
    text.write.option("lineSep", "\r\n").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


_READ = pa.schema(
    [
        ("record_no", pa.int64()), ("record_type", pa.string()), ("target_uri", pa.string()), ("captured_at", pa.string()),
        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()),
    ]
)
_READ_SQL = (
    "record_no bigint, record_type string, target_uri string, captured_at string, "
    "payload_bytes bigint, payload_digest string, refers_to bigint, payload binary"
)


def warc_records(archive: bytes) -> Iterator[tuple[bytes, bytes]]:
    """``(header, block)`` of each record of an uncompressed WARC file."""
    at = 0
    while at < len(archive):
        end = archive.index(b"\r\n\r\n", at) + 4
        header = archive[at:end]
        length = int(_header_value(header, "Content-Length"))
        if not header.startswith(b"WARC/") or archive[end + length : end + length + 4] != b"\r\n\r\n":
            raise ValueError(f"damaged record at byte {at}")
        yield header, archive[end : end + length]
        at = end + length + 4


def read_warc(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row per record of the WARC files in a folder; revisits have no payload."""

    def read(batches):
        def rows():
            for batch in batches:
                for archive in batch.column(0):
                    for header, block in warc_records(archive.as_py()):
                        kind, payload = _header_value(header, "WARC-Type"), None
                        digest = _header_value(header, "WARC-Payload-Digest").removeprefix("sha1:")
                        if kind == "response":
                            payload = _split_http(block)[1]
                            if payload_digest(payload) != digest:
                                raise ValueError("a payload does not match its digest")
                        number, other = _header_value(header, "X-Record-Number"), _header_value(header, "X-Refers-To-Number")
                        yield {
                            "record_no": int(number) if number else None,
                            "record_type": kind,
                            "target_uri": _header_value(header, "WARC-Target-URI"),
                            "captured_at": _header_value(header, "WARC-Date"),
                            "payload_bytes": int(_header_value(header, "X-Payload-Length")),
                            "payload_digest": digest,
                            "refers_to": int(other) if other else None,
                            "payload": payload if with_payload else None,
                        }

        return _batched(rows(), _READ, "payload")

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, _READ_SQL)
