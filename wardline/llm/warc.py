"""WARC archives of web pages: written one gzip member per record, read in byte ranges.

Equal payloads are stored once: the page with the smallest id has the
``response`` record and the others get ``revisit`` records that refer to it.
The reader cuts files into ranges. A task looks for gzip members in its range,
takes those that begin with a WARC header, and reads every record that
starts inside the range to its end.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads of fewer bytes are always stored in full.
LEAST_SHARED_BYTES = 100
#: Beyond so many ranges, tasks read several.
MOST_TASKS = 50_000
RANGE_BYTES = 16 << 20
_READ_BYTES = 1 << 20
_MAGIC = b"\x1f\x8b\x08"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_PAGE = "urn:page:"
_RECORD = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string"


class Record(NamedTuple):
    """Where a record starts in its file, its header fields (names in lower case) and its block."""

    start: int
    header: dict[str, str]
    block: bytes


def page_record(page_id: int | None, url: str, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """The gzip member of one page; with ``refers_to`` it holds no payload."""
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{_PAGE}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "X-Payload-Length": str(len(payload)),
        "Content-Type": "application/http; msgtype=response",
    }
    block = _HTTP % len(payload)
    if refers_to is None:
        block += payload
    else:
        fields["WARC-Refers-To"] = f"<{_PAGE}{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    fields["Content-Length"] = str(len(block))
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    packer = zlib.compressobj(3, wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def write_pages(pages: DataFrame, path: str, date: str = "2026-01-01T00:00:00Z") -> None:
    """Write a record per row of ``pages`` (``page_id, url, html``) to new files below ``path``.

    ``path`` is a URI that every node reaches; ``date`` is the capture date of
    all records. Null texts are empty payloads. Of equal payloads of 100 bytes or
    more, all rows with the smallest ``page_id`` are responses, and so
    are all rows if none has an id.
    """
    target = path if "://" in path else f"file://{path}"
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    shared = rows.where(F.octet_length("payload") >= LEAST_SHARED_BYTES).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    rows = rows.join(shared.where("n > 1").drop("n"), "digest", "left")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(target)
        name = f"pages-{TaskContext.get().partitionId():05d}.warc.gz"
        attempt = f"{folder}/_{name}.{uuid.uuid4().hex}"  # readers skip names with an underscore
        store.create_dir(folder)
        n = 0
        with store.open_output_stream(attempt, compression=None) as out:
            for batch in batches:
                for columns in zip(*batch.columns, strict=True):
                    out.write(page_record(*[c.as_py() for c in columns], date))
                    n += 1
        store.move(attempt, f"{folder}/{name}")
        yield pa.record_batch([pa.array([n], pa.int64())], ["n"])

    rows.select("page_id", "url", "payload", "digest", refers_to.alias("refers_to")).mapInArrow(write, "n bigint").agg(F.sum("n")).collect()


def _member(file: pa.NativeFile, at: int, most: int | None = None) -> tuple[bytes, int] | None:
    """The text of the gzip member at a position (or its first ``most`` bytes) and its end; None if there is none."""
    file.seek(at)
    unpacker, out, size = zlib.decompressobj(31), [], 0
    try:
        while not unpacker.eof and (most is None or size < most):
            packed = file.read(_READ_BYTES if most is None else 4096)
            if not packed:
                return None
            out.append(unpacker.decompress(packed, 0 if most is None else most - size))
            size += len(out[-1])
    except zlib.error:
        return None
    return b"".join(out), file.tell() - len(unpacker.unused_data)


def _next_magic(file: pa.NativeFile, at: int, end: int) -> int | None:
    """The first gzip magic that starts in ``[at, end)``."""
    while at < end:
        file.seek(at)
        data = file.read(min(_READ_BYTES, end - at) + len(_MAGIC) - 1)
        if (i := data.find(_MAGIC)) >= 0:
            return at + i
        at += _READ_BYTES
    return None


def records_between(file: pa.NativeFile, start: int, end: int) -> Iterator[Record]:
    """The records that start in ``[start, end)``, in order."""
    at = start
    while (found := _next_magic(file, at, end)) is not None:
        at = found + 1
        head = _member(file, found, most=8)
        if not head or not head[0].startswith(b"WARC/1."):
            continue  # bytes that only look like a member
        whole = _member(file, found)
        if not whole:
            continue  # damaged or cut off
        text, at = whole
        head, _, block = text.partition(b"\r\n\r\n")
        fields = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
        header = {name.strip().lower(): value.strip() for name, _, value in fields}
        yield Record(found, header, block[: int(header.get("content-length") or 0)])


def _page(record: Record) -> tuple:
    header = record.header
    number = lambda field: int(m[1]) if (m := re.fullmatch(rf"<{_PAGE}(-?\d+)>", header.get(field, ""))) else None
    kind = header.get("warc-type")
    if kind == "revisit":
        size, digest = int(header.get("x-payload-length") or 0), header.get("warc-payload-digest", "").rpartition(":")[2]
    else:
        payload = record.block.partition(b"\r\n\r\n")[2]
        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
    return number("warc-record-id"), header.get("warc-target-uri"), kind, number("warc-refers-to"), size, digest


def read_pages(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """One row per record of the archives below ``path``, by ranges of ``range_bytes``.

    Sizes and digests of responses come from their payloads, those of revisits
    from their headers. Damaged members are passed over.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "length")
    ranges = files.select("path", F.explode(F.sequence(F.lit(0), F.col("length"), F.lit(range_bytes))).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, start in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                store, name = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))
                with store.open_input_file(name) as file:
                    rows = [_page(r) for r in records_between(file, start, start + range_bytes)]
                columns = list(zip(*rows, strict=True)) or [()] * 6
                kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string()]
                names = [field.split()[0] for field in _RECORD.split(", ")]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    # so many tasks as ranges: by columns, adaptive execution would merge these small rows into one task
    return ranges.repartition(max(1, min(ranges.count(), MOST_TASKS))).mapInArrow(read, _RECORD)
