"""Web archives (WARC 1.1, one gzip member per record): written from page tables, read back record by record.

The writer stores equal payloads once. The latest page with a payload keeps it in a ``response`` record; the others
get a ``revisit`` record that refers to it and holds only the HTTP headers.

The reader goes through each archive in one direction. It unpacks one gzip member after the other in small steps, takes as
many bytes as the record's content length says, and compares the digests. A damaged record is reported with its fault, and
reading goes on at the next member. Memory is bounded by the largest payload, or by the step if payloads
aren't asked for.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loom.llm.tables import read_table, stored
from loom.session import work_dir

# Compressed size at which a new archive file is begun.
FILE_BYTES = 1 << 30
STEP = 1 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("file string, offset long, record_type string, record_id string, refers_to string, uri string, date string, "
           "payload_digest string, payload_bytes long, payload binary, fault string")


def sha1_text(data: bytes) -> str:
    """SHA-1 in upper-case base 32, as archives spell it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def open_store(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system that holds ``path``, which may be a plain path or a URI, and the path on it."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return pafs.FileSystem.from_uri(path)


def record(kind: str, record_id: str, uri: str | None, date: str, payload: bytes, refers_to: str | None = None) -> bytes:
    """One WARC record as a gzip member of its own."""
    digest = "sha1:" + sha1_text(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if kind == "response" else b"")
    one_line = " ".join((uri or "").split())
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {date}",
            *([f"WARC-Target-URI: {one_line}"] if one_line else []),
            *([f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {SAME_PAYLOAD}"] if refers_to else []),
            f"WARC-Payload-Digest: {digest}", f"WARC-Block-Digest: sha1:{sha1_text(block)}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def with_latest_copy(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``pages`` with ``latest``: for payloads of ``least_bytes`` or more, the largest ``page_id`` that has the payload."""
    key = F.sha1(F.coalesce("html", F.lit("")).cast("binary"))
    keyed = pages.withColumn("_payload", F.when(F.octet_length(F.coalesce("html", F.lit(""))) >= least_bytes, key))
    latest = keyed.groupBy("_payload").agg(F.max("page_id").alias("latest")).where("_payload is not null")
    return keyed.join(latest, "_payload", "left").drop("_payload")


def write_archives(pages: DataFrame, folder: str, date: str, least_bytes: int = 0, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id, url, html``) to a new ``folder`` that all executors share.

    Returns ``(file, records)``. Only these files belong to the archive: a task that is run again writes new ones, and what an
    interrupted one left behind begins with an underscore, which Spark's readers skip. A null ``html`` is an empty payload. A row without
    ``page_id`` never stands for others. Rows with equal ids and payloads are all stored in full.
    """
    store, root = open_store(folder)
    store.create_dir(root, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, own = TaskContext.get().partitionId(), open_store(folder)[0]
        out = name = None
        files: list[tuple[str, int]] = []

        def close() -> None:
            out.close()
            own.move(f"{root}/_{name}", f"{root}/{name}")

        for batch in batches:
            for page, url, html, latest in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "latest"))):
                if out is None or out.tell() >= file_bytes:
                    if out is not None:
                        close()
                    name = f"pages-{task:05}-{uuid.uuid4().hex[:12]}.warc.gz"
                    out = own.open_output_stream(f"{root}/_{name}", compression=None)
                    files.append((name, 0))
                again = latest is not None and latest != page
                ident = f"urn:page:{page}" if page is not None else f"urn:uuid:{uuid.uuid4()}"
                out.write(record("revisit" if again else "response", ident, url, date, (html or "").encode(), f"urn:page:{latest}" if again else None))
                files[-1] = (name, files[-1][1] + 1)
        if out is not None:
            close()
        yield pa.record_batch([pa.array([f for f, _ in files], pa.string()), pa.array([n for _, n in files], pa.int64())], names=["file", "records"])

    rows = with_latest_copy(pages.select("page_id", "url", "html"), least_bytes)
    return stored(rows.mapInArrow(write, "file string, records long"), "archive-files")


class _Members:
    """The unpacked bytes of a file of gzip members, one member at a time."""

    def __init__(self, source) -> None:
        self.source, self.packed, self.offset = source, b"", 0
        self.plain, self.unpack = b"", None

    def next_member(self) -> bool:
        """Go to the next member, past whatever is left of this one."""
        while self.unpack is not None and self._more():
            self.plain = b""
        self.plain = b""
        if not self.packed:
            self.packed = self.source.read(STEP)
        self.unpack = zlib.decompressobj(31) if self.packed else None
        return self.unpack is not None

    def skip_damage(self) -> None:
        """Go to the next place that looks like the start of a member."""
        self.unpack, self.plain, drop = None, b"", 1
        while True:
            at = self.packed.find(b"\x1f\x8b\x08", drop)
            if at >= 0:
                self.offset, self.packed = self.offset + at, self.packed[at:]
                return
            keep = max(len(self.packed) - 2, min(drop, len(self.packed)))
            more = self.source.read(STEP)
            self.offset, self.packed, drop = self.offset + keep, self.packed[keep:] + more, 0
            if not more:
                self.offset, self.packed = self.offset + len(self.packed), b""
                return

    def _more(self) -> bool:
        if self.unpack.eof:
            return False
        if not self.packed:
            self.packed = self.source.read(STEP)
            if not self.packed:
                raise ValueError("the file ends within a record")
        new = self.unpack.decompress(self.packed, STEP)
        rest = self.unpack.unused_data if self.unpack.eof else self.unpack.unconsumed_tail
        self.offset += len(self.packed) - len(rest)
        self.packed, self.plain = rest, self.plain + new
        return True

    def line(self) -> bytes:
        while (end := self.plain.find(b"\r\n")) < 0:
            if len(self.plain) > STEP or not self._more():
                raise ValueError("a header line has no end")
        line, self.plain = self.plain[:end], self.plain[end + 2:]
        return line

    def take(self, most: int) -> bytes:
        """Up to ``most`` bytes, at least one unless the member is over."""
        while not self.plain and self._more():
            pass
        part, self.plain = self.plain[:most], self.plain[most:]
        return part


def _headers(members: _Members) -> dict[str, str]:
    found = {}
    while line := members.line():
        name, colon, value = line.decode("utf-8", "replace").partition(":")
        if colon:
            found[name.strip().lower()] = value.strip()
    return found


def _one_record(members: _Members, with_payload: bool) -> dict:
    version = members.line()
    if not version.startswith(b"WARC/"):
        raise ValueError("this is no WARC record")
    head = _headers(members)
    if not head.get("content-length", "").isdigit():
        raise ValueError("the content length is missing")
    left = size = int(head["content-length"])
    bare = lambda key: head[key].strip("<>") if key in head else None
    out = {"record_type": head.get("warc-type"), "record_id": bare("warc-record-id"), "refers_to": bare("warc-refers-to"), "uri": bare("warc-target-uri"),
           "date": head.get("warc-date"), "payload_digest": head.get("warc-payload-digest", "").removeprefix("sha1:") or None}
    block, payload, parts, start = hashlib.sha1(), hashlib.sha1(), [], b""
    # HTTP headers come before the payload; they end at the first blank line.
    in_http = head.get("content-type", "").startswith("application/http")
    payload_bytes = 0
    while left:
        part = members.take(left)
        if not part:
            raise ValueError(f"the record ends {left} bytes early")
        left -= len(part)
        block.update(part)
        if in_http:
            start += part
            if (end := start.find(b"\r\n\r\n")) < 0:
                continue
            in_http, start, part = False, start[:end], start[end + 4:]
        payload.update(part)
        payload_bytes += len(part)
        if with_payload:
            parts.append(part)
    spelled = lambda h: base64.b32encode(h.digest()).decode()
    fault = None
    if head.get("warc-block-digest", "sha1:" + spelled(block)) != "sha1:" + spelled(block):
        fault = "the block digest differs"
    if out["record_type"] == "revisit":
        sizes = [line.partition(b":")[2].strip() for line in start.split(b"\r\n") if line.lower().startswith(b"content-length:")]
        payload_bytes = int(sizes[0]) if sizes and sizes[0].isdigit() else None
    elif out["payload_digest"] is None:
        out["payload_digest"] = spelled(payload)
    elif out["payload_digest"] != spelled(payload):
        fault = fault or "the payload digest differs"
    return out | {"payload_bytes": payload_bytes, "payload": b"".join(parts) if with_payload else None, "fault": fault}


def records_of(source, with_payload: bool = True) -> Iterator[dict]:
    """The records of one open archive, each with its offset; damaged ones have a ``fault``."""
    members = _Members(source)
    while True:
        offset = members.offset
        try:
            if not members.next_member():
                return
            offset = members.offset
            found = _one_record(members, with_payload)
            while rest := members.take(STEP):
                if rest.strip(b"\r\n"):
                    found["fault"] = found["fault"] or "more bytes follow than the content length says"
            yield {"offset": offset} | found
        except (ValueError, zlib.error) as damage:
            yield {"offset": offset, "fault": str(damage)}
            members.skip_damage()


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """One row per record of all ``*.warc.gz`` files in ``folder``, with the columns of ``RECORDS``.

    Spark deals the files to tasks by size. ``payload_bytes`` and ``payload_digest`` always describe the full payload, also for a
    revisit, whose own payload is empty. ``offset`` is where the record's gzip member begins in the file.
    """
    fields = [(f.name, {"long": pa.int64(), "binary": pa.binary()}.get(f.dataType.simpleString().replace("bigint", "long"), pa.string()))
              for f in spark.createDataFrame([], RECORDS).schema]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows, held = [], 0
                store, at = open_store(path)
                with store.open_input_stream(at, compression=None) as source:
                    for found in records_of(source, with_payload):
                        rows.append({"file": os.path.basename(at)} | found)
                        held += len(found.get("payload") or b"")
                        if len(rows) >= 5000 or held > 8 * STEP:
                            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(fields))
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(fields))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder)
    return files.select("path").mapInArrow(read, RECORDS)


def pages_through_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, read the archives back, and report each page's record.

    Raises an error if a record comes back damaged or is missing.
    """
    folder = work_dir(spark, "archives")
    written = write_archives(read_table(spark, root, "pages"), folder, date="2024-01-01T00:00:00Z")
    found = stored(read_archives(spark, folder, with_payload=False).join(F.broadcast(written.select("file")), "file", "left_semi"), "records")
    sound, wanted = found.where("fault is null").count(), written.agg(F.sum("records")).first()[0] or 0
    if sound != wanted:
        raise ValueError(f"{wanted} records were written, {sound} came back whole")
    page = lambda c: F.substring_index(c, ":", -1).try_cast("long")
    return found.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
