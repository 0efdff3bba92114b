"""Web archives with a two-level capture index.

Pages are written as WARC files of separately compressed records; a payload that
was stored before is only referred to. The captures are indexed by URL with the
host reversed, so that pages of a site lie together: sorted index lines are
packed into compressed blocks, and a sparse directory keeps the first key of each
block. Looking up a page searches the list of index parts, the part's directory
and the block by bisection, then reads just the record's bytes from its archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.tables import new_folder, packed, unpacked, written

BLOCK = 1000  # captures in a compressed index block
ARCHIVE = 1 << 30  # bytes after which a task starts another archive
READ = 64 << 20  # compressed bytes of records that one task reads
Key = tuple[str, int]  # reversed-host URL and row


def url_key(url: str | None) -> str:
    """The URL without scheme, its host's labels from the top level down: com,example,www)/path?query."""
    try:
        parts = urlsplit(url or "")
        host = parts.hostname or ""
    except ValueError:  # not a URL: kept as it is
        return url or ""
    port = parts.netloc.rpartition(":")[2] if parts.netloc.rpartition(":")[2].isdigit() else ""
    return ",".join(reversed(host.split("."))) + (f":{port}" if port else "") + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def record_id(folder: str, row: int) -> str:
    """The id of a row's record, the same whenever it is written, so that revisits can name it."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{folder}#{row}')}>"


def record(page: dict, date: str, folder: str) -> bytes:
    """One gzip member with the WARC record of a page; a revisit has no payload."""
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + (b"" if page["first"] is not None else page["payload"])
    headers = {
        "WARC-Type": "response" if page["first"] is None else "revisit",
        "WARC-Record-ID": record_id(folder, page["row"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(page["payload"]).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(body)),
    }
    if page["first"] is not None:
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        headers["WARC-Refers-To"] = record_id(folder, page["first"])
        headers["WARC-Refers-To-Row"] = str(page["first"])
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in headers.items()) + "\r\n"
    return gzip.compress(head.encode() + body + b"\r\n\r\n", compresslevel=1, mtime=0)


def parsed(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and payload of a compressed record."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")[2]


def write_archives(pages: DataFrame, folder: str, date: str) -> DataFrame:
    """Write `row, url, payload, first` as archives; returns `key, row, file, offset, size` of each record.

    Every task attempt writes files of its own, and only those of attempts that
    completed are ever referred to.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(folder)
        out, name, offset = None, "", 0
        for batch in batches:
            found = []
            for page in batch.to_pylist():
                if out is None or offset > ARCHIVE:
                    if out:
                        out.close()
                    name, offset = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(name, compression=None)
                data = record(page, date, folder)
                out.write(data)
                found.append({"key": url_key(page["url"]), "row": page["row"], "file": name, "offset": offset, "size": len(data)})
                offset += len(data)
            yield pa.RecordBatch.from_pylist(found, CAPTURE)
        if out:
            out.close()

    return written(pages.mapInArrow(run, "key string, row long, file string, offset long, size long"), "captures")


CAPTURE = pa.schema([("key", pa.string()), ("row", pa.int64()), ("file", pa.string()), ("offset", pa.int64()), ("size", pa.int64())])


def write_index(captures: DataFrame, folder: str) -> list[tuple[Key, str]]:
    """Write the captures as sorted index parts; returns each part's first key and name, in order.

    A part is a file of compressed blocks and a directory with every block's first
    key, offset and size. The list has one entry per part.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(folder)
        name = f"{root}/{uuid.uuid4().hex}"
        directory: list = []
        waiting: list = []
        offset = 0
        with store.open_output_stream(f"{name}.blocks", compression=None) as out:

            def flush() -> None:
                nonlocal offset
                data = zlib.compress("\n".join(map(json.dumps, waiting)).encode(), 1)
                directory.append([waiting[0][:2], offset, len(data)])
                offset += out.write(data)
                waiting.clear()

            for batch in batches:
                for row in zip(*[column.to_pylist() for column in batch.columns]):
                    waiting.append(row)
                    if len(waiting) == BLOCK:
                        flush()
            if waiting:
                flush()
        if directory:
            with store.open_output_stream(f"{name}.directory", compression=None) as out:
                out.write(json.dumps(directory).encode())
            first = directory[0][0]
            yield pa.RecordBatch.from_pylist([{"key": first[0], "row": first[1], "name": name}])

    ordered = captures.repartitionByRange("key", "row").sortWithinPartitions("key", "row")
    parts = written(ordered.mapInArrow(run, "key string, row long, name string"), "index-parts").collect()
    return sorted(((part.key, part.row), part.name) for part in parts)


class CaptureIndex:
    """Looks up captures and reads their records; keeps what neighbouring keys share."""

    def __init__(self, folder: str, parts: list[tuple[Key, str]]):
        self.store, _ = FileSystem.from_uri(folder)
        self.firsts, self.names = [tuple(key) for key, _ in parts], [name for _, name in parts]
        self.directory = lru_cache(4)(self.read_directory)
        self.block = lru_cache(4)(self.read_block)
        self.archive = lru_cache(64)(self.store.open_input_file)

    def read_directory(self, name: str) -> tuple[list[Key], list[tuple[int, int]]]:
        with self.store.open_input_stream(f"{name}.directory", compression=None) as file:
            entries = json.loads(file.read())
        return [tuple(key) for key, _, _ in entries], [(offset, size) for _, offset, size in entries]

    def read_block(self, name: str, offset: int, size: int) -> tuple[list[Key], list[list]]:
        lines = zlib.decompress(self.archive(f"{name}.blocks").read_at(size, offset)).decode().split("\n")
        captures = [json.loads(line) for line in lines]
        return [(key, row) for key, row, *_ in captures], captures

    def find(self, key: Key) -> list | None:
        """[key, row, file, offset, size] of a capture."""
        part = bisect_right(self.firsts, key) - 1
        if part < 0:
            return None
        keys, places = self.directory(self.names[part])
        keys, captures = self.block(self.names[part], *places[bisect_right(keys, key) - 1])
        at = bisect_right(keys, key) - 1
        return captures[at] if at >= 0 and keys[at] == key else None

    def read(self, key: Key) -> tuple[dict[str, str], bytes] | None:
        """Headers and payload of a capture's record."""
        capture = self.find(key)
        return parsed(self.archive(capture[2]).read_at(capture[4], capture[3])) if capture else None


def read_records(wanted: DataFrame, folder: str, parts: list[tuple[Key, str]], tasks: int) -> DataFrame:
    """`row, record_type, first, payload, payload_digest` of every `row, url`, read through the index by `tasks` tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = CaptureIndex(folder, parts)
        for batch in batches:
            found: dict[str, list] = {name: [] for name in ("row", "record_type", "first", "payload", "payload_digest")}
            for key, row in zip(*[column.to_pylist() for column in batch.columns]):
                headers, payload = index.read((key, row))
                first = headers.get("WARC-Refers-To-Row")
                for name, value in zip(found, (row, headers["WARC-Type"], first and int(first), payload, headers["WARC-Payload-Digest"].removeprefix("sha1:"))):
                    found[name].append(value)
            types = (pa.int64(), pa.string(), pa.int64(), pa.binary(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(found.values(), types)], list(found))

    key_of = F.arrow_udf(lambda urls: pa.array([url_key(url) for url in urls.to_pylist()], pa.string()), "string")
    # in the index's order, each block is read about once
    ordered = wanted.select(key_of("url").alias("key"), "row").repartitionByRange(tasks, "key", "row").sortWithinPartitions("key", "row")
    return ordered.mapInArrow(run, "row long, record_type string, first long, payload binary, payload_digest string")


def archive_pages(
    pages: DataFrame, url: str = "url", html: str = "html", page_id: str = "page_id", min_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z"
) -> DataFrame:
    """Write every page to an archive and read it back through the capture index.

    The result has the columns of `pages` but `html`, then `payload` (null for revisits),
    `payload_bytes`, `payload_digest` (base32 SHA-1), `record_type` and
    `refers_to`. The payload is the page's html in UTF-8, empty if null. Of rows
    with equal payloads of at least `min_revisit_bytes` the one with the smallest
    id is a response and the others are revisits that refer to it; a revisit's
    size and digest are those of the payload it refers to. A null or malformed
    URL is archived like any other.
    """
    payload = F.encode(F.coalesce(F.col(f"`{html}`"), F.lit("")), "utf-8")
    others = [name for name in pages.columns if name != html]
    rows = written(
        pages.select(
            packed(pages.select(*[f"`{name}`" for name in others])).alias("doc"), F.struct(F.col(f"`{page_id}`").isNull().alias("unnamed"), F.col(f"`{page_id}`").alias("id"), F.monotonically_increasing_id().alias("row")).alias("name"),
            F.col(f"`{url}`").alias("url"), payload.alias("payload"), F.unhex(F.sha2(payload, 256)).alias("digest"),
        ),
        "pages",
    )
    repeated = (
        rows.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest").agg(F.min("name").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    )
    first = F.when(F.col("first.row") != F.col("name.row"), F.col("first.row"))
    marked = rows.join(repeated, "digest", "left").select(F.col("name.row").alias("row"), "url", "payload", first.alias("first"))
    folder = new_folder(pages.sparkSession, "archive")
    prepare(folder)
    captures = write_archives(marked, folder, date)
    parts = write_index(captures, folder)

    # the rows that ask for records are small: the records' own size says how many tasks should read them
    size = captures.agg(F.sum("size")).first()[0] or 0
    tasks = max(int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // READ + 1)
    records = written(read_records(rows.select("name.row", "url"), folder, parts, tasks), "records")
    responses = records.where("record_type = 'response'").select(
        F.col("row").alias("source"), F.octet_length("payload").cast("long").alias("payload_bytes"), F.col("payload_digest").alias("digest")
    )
    names = rows.select("doc", "name.row", "name.id")
    found = (
        records.withColumn("source", F.coalesce("first", "row")).join(responses, "source").join(names, "row")
        .join(names.select(F.col("row").alias("first"), F.col("id").alias("refers_to")), "first", "left")
    )
    return unpacked(
        found, "doc", others,
        payload=F.when(F.col("first").isNull(), F.col("payload")), payload_bytes=F.col("payload_bytes"), payload_digest=F.col("digest"),
        record_type=F.col("record_type"), refers_to=F.col("refers_to"),
    )


def prepare(folder: str) -> None:
    store, root = FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
