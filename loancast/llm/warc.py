"""Web archives (WARC) with a two-level capture index.

Pages are written as compressed WARC records, each readable by itself. The
index keeps their captures sorted by reversed-host URL key in compressed blocks;
at the end of each index file lies a sparse directory with the first key of each
block. A lookup searches the list of files, then a file's directory, and reads
one block and one record by range.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import lru_cache
from urllib.parse import quote, urlsplit

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loancast.llm.scratch import saved, with_small_batches
from loancast.sources import workspace

ARCHIVE_BYTES = 256 << 20
BLOCK_LINES = 1000
# Neighbouring records are read together up to this many bytes.
READ_BYTES = 4 << 20
# Archive bytes that one task reads back, about.
TASK_BYTES = 8 << 20
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURES = "url_key string, page_id bigint, file string, offset bigint, length bigint"
RECORDS = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, payload binary"


def url_key(url: str | None) -> str:
    """Sort key of a URL: host labels from the last to the first, then the path; no scheme, port or fragment."""
    try:
        parts = urlsplit((url or "").strip())
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:
        return quote(url or "", safe="/:?&=%")
    return quote(f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else ""), safe=",)/:?&=%+;@!$'(*~")


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One compressed WARC record; a revisit holds the headers of the response but not its payload."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f%]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": REVISIT if revisit else None,
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 4, mtime=0)


def parse(data: bytes) -> tuple:
    """The fields of RECORDS from a compressed record; a payload that doesn't match its digest is an error."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size, digest = int(http.rpartition(b": ")[2]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
    response = fields["WARC-Type"] == "response"
    if response and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    number = lambda name: int(fields[name][10:-1]) if len(fields.get(name, "")) > 11 else None
    url = fields.get("WARC-Target-URI")
    url = url and re.sub(r"%([0-9A-F]{2})", lambda m: chr(int(m[1], 16)) if int(m[1], 16) <= 32 or m[1] in ("25", "7F") else m[0], url)
    return number("WARC-Record-ID"), url, size, digest, fields["WARC-Type"], number("WARC-Refers-To"), payload if response else None


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _write(batches: Iterator[pd.DataFrame], folder: str, date: str) -> Iterator[pd.DataFrame]:
    """Write a task's pages; only files named in its result count, so a retried task leaves no doubles."""
    store, path = _open(folder)
    out, name = None, ""
    for pages in batches:
        rows = []
        for page_id, url, html, refers_to in zip(pages["page_id"], pages["url"], pages["html"], pages["refers_to"]):
            if out is None or out.tell() >= ARCHIVE_BYTES:
                if out is not None:
                    out.close()
                name = f"{uuid.uuid4().hex}.warc.gz"
                out = store.open_output_stream(f"{path}/{name}", compression=None)
            payload = (html or "").encode()
            data = record(_int(page_id), url, payload, payload_digest(payload), _int(refers_to), date)
            rows.append((url_key(url), page_id, name, out.tell(), len(data)))
            out.write(data)
        yield pd.DataFrame(rows, columns=["url_key", "page_id", "file", "offset", "length"])
    if out is not None:
        out.close()


def _int(x) -> int | None:
    return None if pd.isna(x) else int(x)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write (page_id, url, html) rows as WARC files in ``folder`` and return their captures.

    Of pages with equal payloads of at least ``least_bytes`` the smallest
    page_id is written whole and the others refer to it. Null html is an empty
    payload, null urls and page_ids are left out of the record, repeated rows
    are written each.
    """
    pages = with_small_batches(pages).select("page_id", "url", "html")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digests = saved(pages.select("page_id", F.sha1(payload).alias("digest"), F.length(payload).alias("bytes")), "payload-digests")
    first = digests.where(F.col("bytes") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    again = digests.join(first, "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()
    store, path = _open(folder)
    store.create_dir(path)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    writer = lambda batches: _write(batches, folder, date)
    # A page may have several captures, of which only some repeat another page.
    return saved(pages.withColumn("digest", F.sha1(payload)).join(saved(again, "revisits"), ["page_id", "digest"], "left").select("page_id", "url", "html", "refers_to").mapInPandas(writer, CAPTURES), "captures")


@dataclass(frozen=True)
class IndexFile:
    """One file of the index: the key of its first capture, and where it is."""

    first: tuple[str, int]
    path: str


def _index(batches: Iterator[pd.DataFrame], folder: str) -> Iterator[pd.DataFrame]:
    """Write a task's sorted captures as blocks, then the directory of their first keys and its length."""
    store, path = _open(folder)
    name, out, directory, lines = f"{uuid.uuid4().hex}.idx", None, [], []

    def block() -> None:
        data = gzip.compress(json.dumps(lines).encode(), 6, mtime=0)
        directory.append((lines[0][0], lines[0][1], out.tell(), len(data)))
        out.write(data)
        lines.clear()

    for rows in batches:
        for line in rows.itertuples(index=False, name=None):
            out = out or store.open_output_stream(f"{path}/{name}", compression=None)
            lines.append(line)
            if len(lines) == BLOCK_LINES:
                block()
    if out is None:
        return
    if lines:
        block()
    data = gzip.compress(json.dumps(directory).encode(), 6, mtime=0)
    out.write(data + len(data).to_bytes(8, "big"))
    out.close()
    yield pd.DataFrame({"url_key": [directory[0][0]], "page_id": [directory[0][1]], "path": [f"{folder}/{name}"]})


def build_index(captures: DataFrame, folder: str) -> list[IndexFile]:
    """Index captures in ``folder``; returns its files in key order, one for each task that wrote."""
    numbered = captures.withColumn("page_id", F.coalesce("page_id", F.lit(-1)))
    store, path = _open(folder)
    store.create_dir(path)
    files = saved(
        numbered.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id").mapInPandas(lambda rows: _index(rows, folder), "url_key string, page_id bigint, path string"),
        "index-files",
    )
    return [IndexFile((row["url_key"], row["page_id"]), row["path"]) for row in files.orderBy("url_key", "page_id").toLocalIterator()]


class IndexReader:
    """Finds captures in an index by searching its files, a file's directory, and one block."""

    def __init__(self, files: list[IndexFile]):
        self.files, self.first = files, [f.first for f in files]
        self.directory = lru_cache(maxsize=4)(self._directory)
        self.block = lru_cache(maxsize=8)(self._block)

    def _directory(self, path: str) -> tuple[list, list]:
        store, at = _open(path)
        with store.open_input_file(at) as f:
            size = int.from_bytes(f.read_at(8, f.size() - 8), "big")
            rows = json.loads(gzip.decompress(f.read_at(size, f.size() - 8 - size)))
        return [(key, page) for key, page, _, _ in rows], [(offset, length) for _, _, offset, length in rows]

    def _block(self, path: str, offset: int, length: int) -> list:
        store, at = _open(path)
        with store.open_input_file(at) as f:
            return [tuple(line) for line in json.loads(gzip.decompress(f.read_at(length, offset)))]

    def find(self, key: str, page_id: int | None = None) -> Iterator[tuple]:
        """The captures (a row of CAPTURES each) of a URL key, or of one page under it."""
        low, high = ((key, -2), (key, float("inf"))) if page_id is None else ((key, page_id), (key, page_id))
        for f in self.files[max(0, bisect_left(self.first, low) - 1) : bisect_right(self.first, high)]:
            first, places = self.directory(f.path)
            for place in places[max(0, bisect_left(first, low) - 1) : bisect_right(first, high)]:
                lines = self.block(f.path, *place)
                yield from lines[bisect_left(lines, low) : bisect_right(lines, (*high, chr(0x10FFFF)))]


def look_up(pages: DataFrame, index: list[IndexFile]) -> DataFrame:
    """The captures of (page_id, url) rows. Rows are sorted by key first, so each block is read once."""

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"url_key": [url_key(url) for url in rows["url"]], "page_id": rows["page_id"].fillna(-1).astype("int64")})

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = IndexReader(index)
        for rows in batches:
            yield pd.DataFrame([c for key, page in zip(rows["url_key"], rows["page_id"].tolist()) for c in reader.find(key, page)], columns=["url_key", "page_id", "file", "offset", "length"])

    keys = pages.select("page_id", "url").mapInPandas(keyed, "url_key string, page_id bigint").distinct()
    return keys.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id").mapInPandas(found, CAPTURES)


def _read(batches: Iterator[pd.DataFrame], folder: str, payloads: bool) -> Iterator[pd.DataFrame]:
    store, path = _open(folder)
    for rows in batches:
        for file, wanted in rows.groupby("file", sort=False):
            ends = (wanted["offset"] + wanted["length"]).tolist()
            starts = wanted["offset"].tolist()
            with store.open_input_file(f"{path}/{file}") as f:
                i = 0
                while i < len(starts):
                    j = i + 1
                    while j < len(starts) and starts[j] <= ends[j - 1] and ends[j] - starts[i] <= READ_BYTES:
                        j += 1
                    data = f.read_at(ends[j - 1] - starts[i], starts[i])
                    records = [parse(data[a - starts[i] : b - starts[i]]) for a, b in zip(starts[i:j], ends[i:j])]
                    yield pd.DataFrame([r if payloads else (*r[:-1], None) for r in records], columns=["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]).astype({"page_id": "Int64", "refers_to": "Int64"})
                    i = j


def read_records(captures: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Read the records of ``captures`` from the archives in ``folder``, by range and in file order."""
    captures = saved(captures, "captures")
    size = captures.agg(F.sum("length")).first()[0] or 0
    ordered = captures.repartition(max(1, size // TASK_BYTES), "file").sortWithinPartitions("file", "offset")
    return ordered.mapInPandas(lambda rows: _read(rows, folder, payloads), RECORDS)


def archived(pages: DataFrame) -> DataFrame:
    """Archive and index ``pages``, then look each up again and read its record back."""
    folder = workspace.run_dir(pages.sparkSession, "archive")
    index = build_index(write_archives(pages, folder), f"{folder}/index")
    return read_records(look_up(pages, index), folder, payloads=False).drop("payload")
