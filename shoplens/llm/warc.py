"""Web pages as WARC archives with a two-level index.

Archives hold one gzip member for each record, so a record can be read alone.
The index has a line for each record, sorted by the page's address with its
host reversed (`com,example,www)/path`), in compressed blocks; a small
directory has the first key of each block. A lookup searches the directory,
reads one block, and then the record's own byte range.
"""

from __future__ import annotations

import base64
import gzip
import io
import json
import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import dataset
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.stores import AttemptFile, opened, saved

#: Index lines in a compressed block.
LINES_PER_BLOCK = 3_000
#: Bytes fetched at once when an archive is read through.
CHUNK = 1 << 20

CAPTURES = "key string, page_id long, url string, kind string, digest string, path string, at long, size long"
DIRECTORY = "first string, last string, path string, at long, size long, captures long"
RECORDS = "page_id long, url string, kind string, payload_digest string, payload_bytes long, refers_to long, payload binary"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def address_key(url: str | None) -> str:
    """An address with its host reversed, lower-cased and without `www`, scheme, port and fragment."""
    try:
        parts = urlsplit((url or "").strip())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return f")/{url}"
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{'?' + parts.query if parts.query else ''}"


def record(page_id: int | None, url: str | None, payload: bytes, size: int, digest: str, refers_to: int | None, captured_at: str) -> bytes:
    """One compressed record; a revisit keeps the page's HTTP head but not its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {captured_at}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\r\n]+", " ", url))
    if refers_to is not None:
        lines += [f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", compresslevel=5, mtime=0)


def _number(value: str | None) -> int | None:
    found = re.search(r"<urn:page:(-?\d+)>", value or "")
    return int(found[1]) if found else None


def parse_record(data: bytes) -> tuple:
    """The columns of RECORDS from one uncompressed record; a damaged payload is an error."""
    head, block = data.split(b"\r\n\r\n", 1)
    lines = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = block[: int(lines["Content-Length"])].split(b"\r\n\r\n", 1)
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    kind, digest = lines["WARC-Type"], lines["WARC-Payload-Digest"].removeprefix("sha1:")
    if kind == "response" and len(payload) != size:
        raise ValueError(f"the record of page {lines['WARC-Record-ID']} is cut short")
    return (_number(lines["WARC-Record-ID"]), lines.get("WARC-Target-URI"), kind, digest, size, _number(lines.get("WARC-Refers-To")), payload if kind == "response" else None)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(schema)], schema=schema)


_TYPES = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}


def _arrow(schema: str) -> pa.Schema:
    return pa.schema([(name, _TYPES[kind]) for name, kind in (c.split() for c in schema.split(", "))])


def write_archives(pages: DataFrame, folder: str, captured_at: str, least_revisit: int = 0, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write a record for each page and the index of all of them; returns the list of captures.

    Of pages with equal payloads of at least `least_revisit` bytes, the one
    with the largest id is stored as a response; the others become revisits
    that refer to it. A null payload is an empty one. Rows with a null id are
    stored as responses, as are repeated rows of the id that others refer to.
    An empty table gives an empty list.
    """
    folder = folder.rstrip("/")
    body = F.coalesce(F.col(f"`{html_col}`").cast("binary"), F.lit(b""))
    rows = pages.select(F.col(f"`{id_col}`").cast("long").alias("page_id"), F.col(f"`{url_col}`").cast("string").alias("url"), body.alias("payload"))
    rows = rows.withColumn("sha1", F.sha1("payload"))
    # Only payloads that come back take part in the join, as one row each.
    repeated = rows.where(F.length("payload") >= least_revisit).groupBy("sha1").agg(F.max("page_id").alias("newest"), F.count(F.lit(1)).alias("n")).where("n > 1").select("sha1", "newest")
    marked = rows.join(repeated, "sha1", "left")
    refers = F.when((F.length("payload") >= least_revisit) & (F.col("page_id") != F.col("newest")), F.col("newest"))
    found = marked.select("page_id", "url", "payload", "sha1", refers.alias("refers_to"))
    captures = saved(found.mapInArrow(_archive_writer(f"{folder}/archives", captured_at), CAPTURES), "captures", f"{folder}/captures")
    ordered = captures.repartitionByRange("key", "path", "at").sortWithinPartitions("key", "path", "at")
    saved(ordered.mapInArrow(_index_writer(f"{folder}/index"), DIRECTORY), "directory", f"{folder}/directory")
    return captures


def _archive_writer(folder: str, captured_at: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = None
        for batch in batches:
            captures = []
            for page_id, url, payload, sha1, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                out = out or AttemptFile(folder, f"part-{TaskContext.get().partitionId():06d}", ".warc.gz")
                digest = base64.b32encode(bytes.fromhex(sha1)).decode()
                data = record(page_id, url, payload, len(payload), digest, refers_to, captured_at)
                captures.append((address_key(url), page_id, url, "response" if refers_to is None else "revisit", digest, out.path, out.write(data), len(data)))
            yield _batch(captures, _arrow(CAPTURES))
        if out:
            out.close()

    return run


def _index_writer(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, lines, directory = None, [], []

        def flush() -> None:
            nonlocal out
            out = out or AttemptFile(folder, f"part-{TaskContext.get().partitionId():06d}", ".cdx.gz")
            data = gzip.compress("\n".join(json.dumps(line, ensure_ascii=False) for line in lines).encode("utf-8", "replace"), mtime=0)
            directory.append((lines[0]["key"], lines[-1]["key"], out.path, out.write(data), len(data), len(lines)))
            lines.clear()

        for batch in batches:
            for line in batch.to_pylist():
                lines.append(line)
                if len(lines) == LINES_PER_BLOCK:
                    flush()
        if lines:
            flush()
        if out:
            out.close()
            yield _batch(directory, _arrow(DIRECTORY))

    return run


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of all archives, read from start to end: the columns of RECORDS.

    A revisit has the digest and size of the full payload but no payload.
    """
    captures = spark.read.schema(CAPTURES).parquet(f"{folder.rstrip('/')}/captures")
    # A task for each archive: the few short paths would otherwise end up in one.
    paths = captures.select("path").distinct()
    paths = paths.repartition(max(1, paths.count()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, size = [], 0
                for data in _members(path):
                    rows.append(parse_record(data))
                    size += len(data)
                    if size > 8 * CHUNK:
                        yield _batch(rows, _arrow(RECORDS))
                        rows, size = [], 0
                yield _batch(rows, _arrow(RECORDS))

    return paths.mapInArrow(run, RECORDS)


def _members(path: str) -> Iterator[bytes]:
    """The uncompressed members of a file of gzip members, one at a time."""
    system, inside = opened(path)
    with system.open_input_stream(inside, compression=None) as f:
        rest = b""
        while rest or (rest := f.read(CHUNK)):
            reader, out = zlib.decompressobj(31), io.BytesIO()
            while not reader.eof:
                if not rest and not (rest := f.read(CHUNK)):
                    raise ValueError(f"{path} is cut short")
                out.write(reader.decompress(rest))
                rest = reader.unused_data
            yield out.getvalue()


def _blocks_of(folder: str):
    """For sorted address keys: the index blocks that may hold each, by binary search in the part of the directory that they span."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, inside = opened(f"{folder}/directory")
        directory = dataset.dataset(inside, schema=_arrow(DIRECTORY), filesystem=system, format="parquet")
        for batch in batches:
            keys = batch.column(0).to_pylist()
            if not keys:
                continue
            part = directory.to_table(filter=(dataset.field("last") >= keys[0]) & (dataset.field("first") <= keys[-1]))
            blocks = part.sort_by([("first", "ascending"), ("last", "ascending")]).to_pylist()
            firsts, lasts = [b["first"] for b in blocks], [b["last"] for b in blocks]
            # Blocks are cut from one sorted list, so their last keys rise too.
            found = [(b["path"], b["at"], b["size"], key) for key in keys for b in blocks[bisect_left(lasts, key) : bisect_right(firsts, key)]]
            yield _batch(found, _arrow("path string, at long, size long, key string"))

    return run


def _captures_in(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines of index blocks with one of the wanted keys."""
    for batch in batches:
        for path, at, size, keys in zip(*(c.to_pylist() for c in batch.columns)):
            wanted, lines = set(keys), map(json.loads, read_range(path, at, size).decode().split("\n"))
            yield _batch([(line["path"], line["at"], line["size"]) for line in lines if line["key"] in wanted], _arrow("path string, at long, size long"))


def _records_at(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records by their byte ranges, in the order of the archives."""
    path = source = None
    for batch in batches:
        rows, size = [], 0
        for new, at, length in zip(*(c.to_pylist() for c in batch.columns)):
            if new != path:
                if source:
                    source.close()
                system, inside = opened(new)
                path, source = new, system.open_input_file(inside)
            source.seek(at)
            data = gzip.decompress(source.read(length))
            rows.append(parse_record(data))
            size += len(data)
            if size > 8 * CHUNK:
                yield _batch(rows, _arrow(RECORDS))
                rows, size = [], 0
        yield _batch(rows, _arrow(RECORDS))
    if source:
        source.close()


def read_pages(addresses: DataFrame, folder: str, url_col: str = "url") -> DataFrame:
    """All captures of the given addresses, through the index: the columns of RECORDS.

    Addresses are sorted as the index is, so each task needs one part of its
    directory. A block is read once for all addresses in it, and records are
    fetched by their byte ranges. An address with very many captures has many
    blocks, which different tasks read. Repeated addresses count once; a null
    one stands for pages without an address, and unknown ones give no rows.
    """
    folder = folder.rstrip("/")

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _batch([(address_key(url),) for url in batch.column(0).to_pylist()], _arrow("key string"))

    wanted = addresses.select(F.col(f"`{url_col}`").cast("string")).distinct().mapInArrow(keys, "key string").distinct()
    blocks = wanted.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(_blocks_of(folder), "path string, at long, size long, key string")
    captures = blocks.groupBy("path", "at", "size").agg(F.collect_set("key").alias("keys")).mapInArrow(_captures_in, "path string, at long, size long")
    return saved(captures, "found-captures").repartitionByRange("path", "at").sortWithinPartitions("path", "at").mapInArrow(_records_at, RECORDS)


def read_range(path: str, at: int, size: int) -> bytes:
    """One gzip member of a file."""
    system, inside = opened(path)
    with system.open_input_file(inside) as f:
        f.seek(at)
        return gzip.decompress(f.read(size))


class CaptureIndex:
    """Looks up single pages by address, from any process that reaches the folder.

    Only the directory is held in memory: one row for each block of lines.
    """

    def __init__(self, spark: SparkSession, folder: str):
        rows = spark.read.schema(DIRECTORY).parquet(f"{folder.rstrip('/')}/directory").collect()
        self._blocks = sorted(rows, key=lambda b: (b.first, b.last, b.path, b.at))
        self._firsts = [b.first for b in self._blocks]

    def captures(self, url: str) -> list[dict]:
        """Index lines of an address; captures of one address may span several blocks."""
        key, found = address_key(url), []
        for block in reversed(self._blocks[: bisect_right(self._firsts, key)]):
            if block.last < key:
                break
            lines = map(json.loads, read_range(block.path, block.at, block.size).decode().split("\n"))
            found += [line for line in lines if line["key"] == key]
        return found

    def read(self, capture: dict) -> tuple:
        """One record by its byte range: the columns of RECORDS."""
        return parse_record(read_range(capture["path"], capture["at"], capture["size"]))
