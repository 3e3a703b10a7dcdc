"""Web archives (WARC 1.1) as a Spark data source.

``pages.write.format("warc").mode("append").save(folder)`` writes one archive
per task and ``spark.read.format("warc").load(folder)`` reads them back, after
``register(spark)``.  Both take the columns of ``SCHEMA`` by name.  Records are
compressed one by one, as is usual for archives, and each tells its compressed
length in a gzip extra field.  Archives without that field and plain ones can be
read, too.

Reading plans partitions of whole files, small ones together.  A record's
headers are read first; if they don't meet the pushed-down conditions on type,
address, id or digest, or if the option ``payload`` is "false", the reader jumps
to the next record.  Only in compressed archives without the length field does
it have to decompress what it passes over.

Payloads that repeat are stored once: ``mark_revisits`` says which rows are
``response`` records and which only refer to one (``revisit``).

Addresses lose their control characters, which a header can't hold.  Rows
without an id get a random record id and come back without one.
"""

from __future__ import annotations

import gzip
import io
import re
import struct
import uuid
from base64 import b32encode
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull, StringStartsWith, WriterCommitMessage,
)

SCHEMA = "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, payload_bytes bigint, payload binary"
_ARROW = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PARTITION_BYTES, BATCH_ROWS, BATCH_BYTES = 128_000_000, 5000, 16_000_000
UNFINISHED = "_unfinished"
#: How the gzip extra field with a record's compressed length begins: bytes of all fields, name, bytes of this one.
LENGTH_FIELD = struct.pack("<H2sH", 12, b"LN", 8)


def mark_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """The records to write for ``pages`` (page_id, url, html), one for each row.

    Of equal payloads of at least ``least_bytes`` bytes, the rows with the
    smallest page_id are responses and the others refer to it.  A null html is
    an empty payload; a row without an id refers to one that has an id.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("bigint"), "url", html.alias("payload"), F.sha1(html).alias("sha1"))
    copies = rows.where(F.length("payload") >= least_bytes).groupBy("sha1").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    again = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    return rows.join(copies, "sha1", "left").select(
        "page_id", "url", F.when(again, "revisit").otherwise("response").alias("record_type"), F.when(again, F.col("first")).alias("refers_to"),
        F.col("sha1").alias("payload_digest"), F.length("payload").cast("bigint").alias("payload_bytes"), F.when(~again, F.col("payload")).alias("payload"))


def measured(records: DataFrame) -> DataFrame:
    """``records`` with the size and digest of each payload that was read, in place of those its headers name."""
    sha1 = F.sha1("payload")
    digits = F.concat(*[F.lpad(F.conv(F.substring(sha1, k, 10), 16, 32), 8, "0") for k in range(1, 41, 10)])
    digest = F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")
    return records.withColumns({"payload_bytes": F.coalesce(F.length("payload").cast("bigint"), "payload_bytes"), "payload_digest": F.coalesce(digest, "payload_digest")})


def record(row: dict, date: str) -> bytes:
    """One record.  ``payload_digest`` is given in hexadecimal."""
    name = lambda page: f"<urn:page:{page}>" if page is not None else f"<urn:uuid:{uuid.uuid4()}>"
    payload = row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Type: {row['record_type']}", f"WARC-Record-ID: {name(row['page_id'])}", f"WARC-Date: {date}"]
    if row["url"] is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x1f\x7f]", "", row["url"]))
    head.append(f"WARC-Payload-Digest: sha1:{b32encode(bytes.fromhex(row['payload_digest'])).decode()}")
    if row["record_type"] == "revisit":
        head += [f"WARC-Refers-To: {name(row['refers_to'])}", f"WARC-Profile: {PROFILE}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + len(payload)}", "", ""]
    return b"".join(("\r\n".join(head).encode("utf-8", "replace"), http, payload, b"\r\n\r\n"))


def packed(data: bytes) -> bytes:
    """Compressed data that tells its own length."""
    member = gzip.compress(data, 1)
    length = len(member) + len(LENGTH_FIELD) + 8
    return b"".join((member[:3], b"\4", member[4:10], LENGTH_FIELD, struct.pack("<Q", length), member[10:]))


def packed_length(head: bytes) -> int | None:
    """The length that compressed data with these first 24 bytes tells, if any."""
    return struct.unpack("<Q", head[16:24])[0] if len(head) == 24 and head[3] & 4 and head[10:16] == LENGTH_FIELD else None


class Part:
    """The next ``size`` bytes of a file."""

    def __init__(self, file: io.BufferedReader, size: int):
        self.file, self.left = file, size

    def read(self, size: int) -> bytes:
        data = self.file.read(min(size, self.left))
        self.left -= len(data)
        return data


@dataclass
class Written(WriterCommitMessage):
    """The archive that a task has finished, or None."""

    name: str | None


class ArchiveWriter(DataSourceArrowWriter):
    """Each task writes an archive aside; the commit moves those of the successful tasks into the folder."""

    def __init__(self, folder: str):
        self.folder = folder

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, root = fs.FileSystem.from_uri(self.folder)
        name, out = f"{uuid.uuid4().hex}.warc.gz", None
        date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        for batch in iterator:
            if batch.num_rows and out is None:
                store.create_dir(f"{root}/{UNFINISHED}", recursive=True)
                out = store.open_output_stream(f"{root}/{UNFINISHED}/{name}", compression=None, buffer_size=1 << 20)
            for k in range(batch.num_rows):
                out.write(packed(record({column: batch[column][k].as_py() for column in _ARROW.names}, date)))
        if out is None:
            return Written(None)
        out.close()
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        store, root = fs.FileSystem.from_uri(self.folder)
        store.create_dir(root, recursive=True)
        for name in (message.name for message in messages if message and message.name):
            store.move(f"{root}/{UNFINISHED}/{name}", f"{root}/{name}")

    def abort(self, messages: list[Written | None]) -> None:
        """What was written aside stays there; readers pass it over."""


@dataclass
class Archives(InputPartition):
    """Files that one task reads."""

    paths: list[str]


class ArchiveReader(DataSourceReader):
    """Reads records whose headers meet all pushed-down conditions."""

    def __init__(self, folder: str, payload: bool):
        self.folder, self.payload, self.wanted = folder, payload, []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for condition in filters:
            known = isinstance(condition, (EqualTo, In, StringStartsWith, IsNotNull)) and condition.attribute[0] in ("page_id", "url", "record_type", "refers_to", "payload_digest")
            if known:
                self.wanted.append(condition)
            else:
                yield condition

    def _fits(self, headers: dict) -> bool:
        for condition in self.wanted:
            value = headers[condition.attribute[0]]
            if value is None or isinstance(condition, EqualTo) and value != condition.value or isinstance(condition, In) and value not in condition.value or isinstance(condition, StringStartsWith) and not value.startswith(condition.value):
                return False
        return True

    def partitions(self) -> Sequence[Archives]:
        store, root = fs.FileSystem.from_uri(self.folder)
        found = [x for x in store.get_file_info(fs.FileSelector(root, allow_not_found=True)) if x.is_file and re.search(r"\.warc(\.gz)?$", x.path) and x.base_name[0] not in "._"]
        parts, size = [Archives([])], 0
        for file in sorted(found, key=lambda x: x.path):
            if parts[-1].paths and size + file.size > PARTITION_BYTES:
                parts, size = [*parts, Archives([])], 0
            parts[-1].paths.append(file.path)
            size += file.size
        return parts

    def read(self, partition: Archives) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(self.folder)
        rows, size = [], 0
        for path in partition.paths:
            with io.BufferedReader(store.open_input_file(path), 1 << 20) as raw:
                for row in self._unpacked(raw) if path.endswith(".gz") else self._records(raw):
                    rows.append(row)
                    size += len(row["payload"] or b"")
                    if len(rows) >= BATCH_ROWS or size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _ARROW)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _ARROW)

    def _unpacked(self, raw: io.BufferedReader) -> Iterator[dict]:
        at = 0
        while length := packed_length(raw.read(24)):
            raw.seek(at)
            yield from self._records(gzip.GzipFile(fileobj=Part(raw, length), mode="rb"), alone=True)
            at += length
            raw.seek(at)
        raw.seek(at)
        yield from self._records(gzip.GzipFile(fileobj=raw))

    def _records(self, stream, alone: bool = False) -> Iterator[dict]:
        """The wanted records of a stream; one that is ``alone`` in it isn't read further than needed."""
        while first := stream.readline():
            if not first.startswith(b"WARC/"):
                if first.strip():
                    raise ValueError("the archive is damaged: a record was expected")
                continue
            headers, _ = _headers(stream)
            page = lambda name: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", headers.get(name, ""))) else None
            row = {"page_id": page("warc-record-id"), "url": headers.get("warc-target-uri"), "record_type": headers.get("warc-type"), "refers_to": page("warc-refers-to"),
                   "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha1:") or None, "payload_bytes": None, "payload": None}
            left = int(headers["content-length"])
            if self._fits(row):
                row["payload_bytes"] = left
                if headers.get("content-type", "").startswith("application/http"):
                    status = stream.readline()
                    http, size = _headers(stream)
                    left -= len(status) + size
                    row["payload_bytes"] = int(http.get("content-length", left))
                if self.payload and row["record_type"] != "revisit":
                    row["payload"], left = stream.read(left), 0
                yield row
            if left and alone:
                return
            if left:
                stream.seek(stream.tell() + left)


def _headers(stream) -> tuple[dict[str, str], int]:
    """Header lines up to the empty one, by lower-case name, and their bytes."""
    found, size = {}, 0
    while line := stream.readline():
        size += len(line)
        if not line.strip():
            break
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.lower()] = value.strip()
    return found, size


class ArchiveSource(DataSource):
    """The data source "warc"; options: ``path`` and, for reading, ``payload`` ("false" leaves payloads out)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> ArchiveReader:
        return ArchiveReader(self.options["path"], self.options.get("payload", "true").lower() != "false")

    def writer(self, schema, overwrite: bool) -> ArchiveWriter:
        if overwrite:
            raise ValueError("archives are only added to a folder; use mode append")
        return ArchiveWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the source known to a session and let Spark push conditions down to Python sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(ArchiveSource)
