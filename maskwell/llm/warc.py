"""Web archives in seekable Zstandard bundles.

A bundle holds WARC records in frames that decompress on their own, and ends with a seek
table of their sizes, so any reader of Zstandard can unpack the whole file and an indexed one
can fetch a single record.  The index maps each record to its bundle, frame and offset within
the frame.  Of pages with equal payloads, one record carries the payload and the others are
revisits that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import time
from collections.abc import Callable, Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maskwell.llm.common import no_null, stored
from maskwell.session import run_folder

FRAME = 1 << 20  # bytes of records to a frame, unless one record is longer
BUNDLE = 1 << 28  # bytes to a bundle, about
TABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1  # magic numbers of the seek table's frame and its end
RECORD, HTTP = "urn:page:", b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def _storage(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path that executors share, and the path within it."""
    # Hadoop writes file:/x where a URI needs file:///x, and has names of its own for the same stores
    for hadoop, plain in (("^file:/(?=[^/])", "file:///"), ("^s3[an]://", "s3://"), ("^dbfs:/+", "file:///dbfs/")):
        path = re.sub(hadoop, plain, path)
    return fs.FileSystem.from_uri(path)


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_record(key, url: str | None, payload: bytes, date: str, refers_to=None, revisit: bool = False) -> bytes:
    """One WARC record of the UTC time ``date``.  A revisit carries the payload's digest and length, not
    the payload."""
    block = HTTP if revisit else HTTP + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <{RECORD}{key}>",
             f"WARC-Date: {date}", "WARC-Target-URI: " + (url or "").replace("\r", "%0D").replace("\n", "%0A"),
             f"WARC-Payload-Digest: sha1:{_digest(payload)}", f"Payload-Length: {len(payload)}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if revisit:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <{RECORD}{refers_to}>"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """The header fields and the payload of one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


class Bundle:
    """A bundle being written: under another name until it is whole."""

    def __init__(self, path: str, attempt: int):
        self.storage, self.path = _storage(path)
        self.storage.create_dir(self.path.rpartition("/")[0])
        self.unfinished = f"{self.path}.{attempt}"
        self.file = self.storage.open_output_stream(self.unfinished, compression=None)
        self.frames, self.waiting, self.size = [], [], 0

    def add(self, record: bytes) -> tuple[int, int]:
        """Add a record; returns its frame and its offset in it."""
        if self.waiting and self.size + len(record) > FRAME:
            self.end_frame()
        at = self.size
        self.waiting.append(record)
        self.size += len(record)
        return len(self.frames), at

    def end_frame(self) -> None:
        packed = zstandard.compress(b"".join(self.waiting))
        self.file.write(packed)
        self.frames.append((len(packed), self.size))
        self.waiting, self.size = [], 0

    def close(self) -> None:
        if self.waiting:
            self.end_frame()
        table = b"".join(struct.pack("<II", *f) for f in self.frames)
        table += struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.file.write(struct.pack("<II", TABLE, len(table)) + table)
        self.file.close()
        self.storage.move(self.unfinished, self.path)


def read_frames(path: str) -> Callable[[int], bytes]:
    """A function from a frame's number to its decompressed bytes, by the bundle's seek table."""
    storage, inner = _storage(path)
    file = storage.open_input_file(inner)
    size = file.size()
    n, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
    if magic != SEEKABLE:
        raise ValueError(f"{path} has no seek table")
    starts, at = [], 0
    for packed, _ in struct.iter_unpack("<II", file.read_at(8 * n, size - 9 - 8 * n)):
        starts.append((at, packed))
        at += packed
    return lambda frame: zstandard.decompress(file.read_at(starts[frame][1], starts[frame][0]))


def write_archive(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url",
                  html: str = "html") -> DataFrame:
    """Write a record for every row to bundles in ``folder``; returns the index ``key, bundle,
    frame, offset, length``.

    Of equal payloads, the row with the largest key is the response and the others revisit it.
    Null pages have an empty payload.  Rows that repeat the largest key with the same payload
    are responses each; a null key is archived, as a revisit where an equal payload has a
    key.  All records bear the time at which the archive was begun.  A task that runs again
    replaces its own bundles."""
    date = time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())
    pages = pages.select(F.col(key).alias("id"), F.col(url).alias("url"), no_null(html).alias("html"))
    kind = pages.schema["id"].dataType.simpleString()
    sums = stored(pages.select("id", F.sha1(F.col("html").cast("binary")).alias("sum")), "warc_sums")
    # Written first, so that the join can split a payload that very many pages share.
    shared = stored(sums.groupBy("sum").agg(F.max("id").alias("refers_to"), F.count("*").alias("n"))
                    .where("n > 1 and refers_to is not null").drop("n"), "warc_shared")
    revisits = (sums.join(shared, "sum").where("not id <=> refers_to")
                .select("id", F.col("sum").alias("of"), "refers_to").distinct())
    rows = (pages.withColumn("sum", F.sha1(F.col("html").cast("binary"))).alias("p")
            .join(revisits.alias("r"), F.col("p.id").eqNullSafe(F.col("r.id")) & (F.col("sum") == F.col("of")), "left")
            .select("p.id", "url", F.col("html").cast("binary").alias("html"), "refers_to"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, bundle, written = TaskContext.get(), None, 0
        for batch in batches:
            places = []
            for id_, url, html, refers_to in zip(*(batch[c] for c in ("id", "url", "html", "refers_to"))):
                if bundle is None:
                    path = f"{folder}/part-{task.partitionId():05d}-{written:04d}.warc.zst"
                    bundle = Bundle(path, task.taskAttemptId())
                record = write_record(id_.as_py(), url.as_py(), html.as_py(), date, refers_to.as_py(), refers_to.is_valid)
                places.append((path, *bundle.add(record), len(record)))
                if bundle.file.tell() > BUNDLE:
                    bundle.close()
                    bundle, written = None, written + 1
            yield pa.RecordBatch.from_arrays(
                [batch["id"], *[pa.array([p[i] for p in places], t) for i, t in enumerate(
                    (pa.string(), pa.int32(), pa.int64(), pa.int64()))]], [key, "bundle", "frame", "offset", "length"])
        if bundle is not None:
            bundle.close()

    return stored(rows.mapInArrow(work, f"`{key}` {kind}, bundle string, frame int, offset long, length long"),
                  "warc_index")


def read_archive(index: DataFrame, key: str = "page_id") -> DataFrame:
    """Fetch the indexed records: ``key, payload_bytes, payload_digest, record_type, refers_to,
    payload``.  The payload is null for revisits; length and digest are those of the full one."""
    kind = index.schema[key].dataType.simpleString()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = number = frames = None
        for batch in batches:
            out, size = [], 0
            for row in batch.to_pylist():
                if row["bundle"] != path:
                    path, number, frames = row["bundle"], None, read_frames(row["bundle"])
                if row["frame"] != number:
                    number, frame = row["frame"], frames(row["frame"])
                fields, payload = read_record(frame[row["offset"]:row["offset"] + row["length"]])
                response = fields["WARC-Type"] == "response"
                out.append((row["id"], len(payload) if response else int(fields["Payload-Length"]),
                            _digest(payload) if response else fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                            fields["WARC-Type"],
                            fields.get("WARC-Refers-To", "").removeprefix(f"<{RECORD}").removesuffix(">") or None,
                            payload if response else None))
                size += len(payload)
                if size > 1 << 25:
                    yield _batch(out)
                    out, size = [], 0
            if out:
                yield _batch(out)

    def _batch(out):
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*out), (None, pa.int64(), pa.string(), pa.string(), pa.string(),
                                                        pa.binary()))],
            ["id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])

    rows = (index.select(F.col(key).cast("string").alias("id"), "bundle", "frame", "offset", "length")
            .repartition("bundle").sortWithinPartitions("bundle", "frame", "offset"))
    return (rows.mapInArrow(work, "id string, payload_bytes long, payload_digest string, record_type string, "
                                  "refers_to string, payload binary")
            .select(F.col("id").cast(kind).alias(key), "payload_bytes", "payload_digest", "record_type",
                    F.col("refers_to").cast(kind).alias("refers_to"), "payload"))


def archive(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Archive all pages in a new folder of the shared output root and read them back."""
    folder = run_folder(pages.sparkSession, "warc")
    return read_archive(write_archive(pages, folder, key, url, html), key)
