"""Web archives with a two-level capture index.

Pages are written as WARC records, each compressed on its own. The index sorts captures by
URL with the host reversed (`org,example)/path`), so that a site's pages lie together, and
stores the sorted lines in compressed blocks. A sparse directory holds the first key of each
block. A lookup searches the directory, reads one block, searches that, and then reads just
the record's bytes from the archive.

Archives and index lie under a folder that every executor reaches: a local path, or an
address that pyarrow's file systems open (s3://, gs://, hdfs://).
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
from bisect import bisect_left
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.storage import saved

RESPONSE, REVISIT = "response", "revisit"
BLOCK_LINES = 1000
#: An archive file is closed when it has grown to this size.
ARCHIVE_BYTES = 1 << 30
_CONTROL = re.compile(r"[\x00-\x20\x7f]")


def url_key(url: str | None) -> str:
    """Sort key of a URL: reversed host, then path and query. Scheme, port, user and fragment don't count."""
    url = _CONTROL.sub(lambda m: f"%{ord(m[0]):02X}", (url or "").strip())
    try:
        parts = urlsplit(url if "//" in url else f"//{url}")
        host = (parts.hostname or "").rstrip(".")
    except ValueError:
        return url.lower()
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{query}"


def _capture_key(url: str | None, page_id: int | None) -> str:
    return f"{url_key(url)} {'' if page_id is None else page_id}"


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id, url, payload: bytes, refers_to, revisit: bool, date: str) -> bytes:
    body = b"" if revisit else payload
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    lines = ["WARC/1.1", f"WARC-Type: {REVISIT if revisit else RESPONSE}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
             f"WARC-Date: {date}", f"WARC-Target-URI: {_CONTROL.sub(lambda m: f'%{ord(m[0]):02X}', url or '')}",
             f"WARC-Payload-Digest: sha1:{_payload_digest(payload)}"]
    if revisit:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <urn:page:{refers_to}>"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(head) + len(body)}", "", ""]
    return gzip.compress("\r\n".join(lines).encode() + head + body + b"\r\n\r\n", 6, mtime=0)


def _parsed(record: bytes) -> tuple[dict[str, str], int, bytes]:
    """The record's own headers, the payload's length and what the record has of the payload."""
    own, _, rest = gzip.decompress(record).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in own.decode().split("\r\n")[1:])
    http, _, body = rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")
    return headers, int(re.search(rb"Content-Length: (\d+)", http)[1]), body


class _Files:
    """Numbered files of one task under a folder. Names are new for each attempt, so a repeated task overwrites nothing."""

    def __init__(self, folder: str, suffix: str):
        self._fs, self._folder = pyarrow.fs.FileSystem.from_uri(folder)
        self._fs.create_dir(self._folder)
        self._suffix, self._out = suffix, None

    def write(self, data: bytes, most: int = ARCHIVE_BYTES) -> tuple[str, int]:
        """Append; returns the file's name and where the data begins."""
        if self._out is None or self._out.tell() >= most:
            self.close()
            self.name = f"{uuid.uuid4().hex}{self._suffix}"
            self._out = self._fs.open_output_stream(f"{self._folder}/{self.name}", compression=None)
        at = self._out.tell()
        self._out.write(data)
        return self.name, at

    def close(self) -> None:
        if self._out is not None:
            self._out.close()
            self._out = None


@lru_cache(maxsize=4)
def _opened(folder: str, name: str):
    fs, path = pyarrow.fs.FileSystem.from_uri(folder)
    return fs.open_input_file(f"{path}/{name}")


def _bytes_at(folder: str, name: str, offset: int, length: int) -> bytes:
    return _opened(folder, name).read_at(length, offset)


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0,
                   id_column: str = "page_id", url_column: str = "url", payload_column: str = "html") -> DataFrame:
    """Write one WARC record per page under `folder`; returns where each is: key, file, offset, length.

    Of pages with equal payloads of at least `least_bytes` bytes, the one with the smallest id
    keeps the payload, and the others are revisit records that refer to it. A null payload is
    empty. Repeated rows of the keeping page keep theirs too. A page without an id refers to
    another with the same payload, if one has an id.
    """
    payload = F.coalesce(F.col(payload_column).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_column).cast("long").alias("id"), F.col(url_column).cast("string").alias("url"),
                        payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    first = rows.filter(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(F.min("id").alias("first"))
    joined = rows.join(first, "digest", "left").select(
        "id", "url", "payload", "first", (F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))).alias("revisit"))

    def write(batches):
        files = _Files(folder, ".warc.gz")
        for batch in batches:
            found = []
            for page, url, body, refers_to, revisit in zip(*(batch.column(k) for k in range(5)), strict=True):
                page, url = page.as_py(), url.as_py()
                data = _record(page, url, body.as_py().encode(), refers_to.as_py(), revisit.as_py(), date)
                found.append((_capture_key(url, page), *files.write(data), len(data)))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(
                zip(*found, strict=True) if found else [[]] * 4, (pa.string(), pa.string(), pa.int64(), pa.int64()), strict=True)],
                names=["key", "file", "offset", "length"])
        files.close()

    return saved(joined.mapInArrow(write, "key string, file string, offset long, length long"), "captures")


@dataclass
class CaptureIndex:
    """folder of the index files, and each file's first key, sorted. There is one file per task that wrote the index."""

    folder: str
    firsts: list[str]
    files: list[str]


def build_index(captures: DataFrame, folder: str, block_lines: int = BLOCK_LINES) -> CaptureIndex:
    """Sort captures by key into compressed blocks, each file with a directory of its blocks beside it."""
    def write(batches):
        files, lines, directory = _Files(folder, ".cdx.gz"), [], []

        def flush():
            block = gzip.compress("".join(f"{json.dumps(line)}\n" for line in lines).encode(), 6, mtime=0)
            directory.append((lines[0][0], files.write(block, 1 << 62)[1], len(block)))
            lines.clear()

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                lines.append(row)
                if len(lines) == block_lines:
                    flush()
        if lines:
            flush()
        if directory:
            files.close()
            fs, path = pyarrow.fs.FileSystem.from_uri(folder)
            with fs.open_output_stream(f"{path}/{files.name}.dir", compression=None) as out:
                out.write(json.dumps(directory).encode())
            yield pa.record_batch([pa.array([directory[0][0]]), pa.array([files.name])], names=["first", "file"])

    order = captures.select("key", "file", "offset", "length").repartitionByRange("key").sortWithinPartitions("key")
    # keys sort by their UTF-8 bytes in Spark, as Python's strings do by code points
    found = sorted(saved(order.mapInArrow(write, "first string, file string"), "directory").collect())
    return CaptureIndex(folder, [r["first"] for r in found], [r["file"] for r in found])


@lru_cache(maxsize=2)
def _directory(folder: str, name: str) -> tuple[list[str], list[tuple[int, int]]]:
    fs, path = pyarrow.fs.FileSystem.from_uri(folder)
    with fs.open_input_stream(f"{path}/{name}.dir", compression=None) as data:
        blocks = json.loads(data.read())
    return [b[0] for b in blocks], [(b[1], b[2]) for b in blocks]


@lru_cache(maxsize=2)
def _block(folder: str, name: str, offset: int, length: int) -> list[list]:
    return [json.loads(line) for line in gzip.decompress(_bytes_at(folder, name, offset, length)).splitlines()]


def _captures_of(index: CaptureIndex, prefix: str):
    """Index lines whose key starts with `prefix`, in order."""
    for k in range(max(0, bisect_left(index.firsts, prefix) - 1), len(index.files)):
        if index.firsts[k] > prefix and not index.firsts[k].startswith(prefix):
            return
        firsts, blocks = _directory(index.folder, index.files[k])
        for b in range(max(0, bisect_left(firsts, prefix) - 1), len(blocks)):
            if firsts[b] > prefix and not firsts[b].startswith(prefix):
                return
            for line in _block(index.folder, index.files[k], *blocks[b]):
                if line[0].startswith(prefix):
                    yield line
                elif line[0] > prefix:
                    return


def find_captures(index: CaptureIndex, requests: DataFrame, url_column: str = "url", id_column: str | None = None) -> DataFrame:
    """Where the captures of each requested URL are (key, file, offset, length), or with id_column just the one of that page.

    Requests are sorted first, so that a task reads each block once. Equal requests are answered once.
    """
    columns = [F.col(url_column).cast("string").alias("url")] + ([F.col(id_column).cast("long").alias("id")] if id_column else [])

    def keys(batches):
        for batch in batches:
            urls = batch.column("url").to_pylist()
            ids = batch.column("id").to_pylist() if id_column else [None] * len(urls)
            yield pa.record_batch([pa.array(map(_capture_key, urls, ids), pa.string())], names=["key"])

    def find(batches):
        for batch in batches:
            found = []
            for key in batch.column("key").to_pylist():
                for line in _captures_of(index, key):
                    if id_column is None or line[0] == key:
                        found.append(line)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(
                zip(*found, strict=True) if found else [[]] * 4, (pa.string(), pa.string(), pa.int64(), pa.int64()), strict=True)],
                names=["key", "file", "offset", "length"])

    wanted = requests.select(*columns).mapInArrow(keys, "key string").distinct()
    return wanted.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(
        find, "key string, file string, offset long, length long")


def read_records(folder: str, places: DataFrame, with_payload: bool = False) -> DataFrame:
    """Read records by their places: page_id, payload_bytes, payload_digest, record_type, refers_to and, if
    asked for, payload (null for revisits). A payload that doesn't match its digest is an error."""
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"] + ["payload"] * with_payload
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()][:len(names)]

    def number(name: str | None) -> int | None:
        digits = (name or "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    def read(batches):
        for batch in batches:
            found = []
            for name, offset, length in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length")), strict=True):
                headers, size, body = _parsed(_bytes_at(folder, name, offset, length))
                digest, kind = headers["WARC-Payload-Digest"].removeprefix("sha1:"), headers["WARC-Type"]
                if kind == RESPONSE and _payload_digest(body) != digest:
                    raise ValueError(f"damaged record in {name} at {offset}")
                found.append((number(headers["WARC-Record-ID"]), size, digest, kind, number(headers.get("WARC-Refers-To")),
                              body.decode() if kind == RESPONSE else None)[:len(names)])
            yield pa.record_batch([pa.array(c, t) for c, t in zip(
                zip(*found, strict=True) if found else [[]] * len(names), kinds, strict=True)], names=names)

    fields = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    # neighbouring records are read by one task, in the order in which they lie there
    near = places.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
    return near.mapInArrow(read, fields + ", payload string" * with_payload)
