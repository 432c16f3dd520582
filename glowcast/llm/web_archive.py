"""Web pages as WARC files, with a two-level index from URL to record.

Records are gzip members of their own, so one can be read by its byte range.
Payloads that repeat are stored once; the other captures are revisit records.

The index lists all captures by URL key (host names reversed, so that a site's
pages are neighbours). Its lines lie in compressed blocks in sorted order, and a
sparse directory holds the first key of each block. A lookup searches the
directory, unpacks the blocks that can hold its keys and reads the byte ranges.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glowcast.llm.grams import slices
from glowcast.llm.scratch import file_system, new_folder, stored

#: Captures per index block, and payload bytes from which repeats become revisits.
BLOCK_LINES, REVISIT_BYTES = 512, 1000

_INDEX = "key string, page_id long, file string, offset long, length long"


def url_key(url: str | None) -> str:
    """Lower-case host with its labels reversed, then path and query: ``org,example)/a?b``."""
    try:
        parts = urlsplit(url or "")
        host, port = parts.hostname or "", f":{parts.port}" if parts.port else ""
    except ValueError:
        return (url or "").lower()
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}{port}){parts.path or '/'}{query}"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record; a revisit keeps the HTTP header of its payload but not the payload."""
    header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = header if refers_to is not None else header + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    target = "".join(c if c.isprintable() else "%%%02X" % ord(c) for c in url or "about:blank")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields.items()), "\r\n"]).encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """Page, payload size and digest, type and referred page of one unpacked record; a stored payload is checked."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.decode().rsplit("Content-Length: ", 1)[1])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    if fields["WARC-Type"] == "response" and (len(payload), hashlib.sha1(payload).hexdigest()) != (size, digest):
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    page = lambda field: int(fields[field][10:-1]) if fields.get(field, "<urn:page:>") != "<urn:page:>" else None
    return {"page_id": page("WARC-Record-ID"), "payload_bytes": size, "payload_digest": digest, "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To")}


def write_archive(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) and return the captures.

    Of rows with equal payloads of at least ``REVISIT_BYTES`` bytes the one with the
    largest ``page_id`` is a response and the others revisit it; rows that share this
    largest id are all responses, and so are rows without a ``page_id`` when no row of
    the group has one. Null html is an empty payload.
    """
    folder = folder or new_folder(pages.sparkSession, "warc")
    # Short payloads get a key of their own, so that they do not meet in one task.
    digest = F.when(F.octet_length("html") >= REVISIT_BYTES, F.sha1("html")).otherwise(F.concat(F.lit("page "), F.coalesce(F.col("page_id").cast("string"), F.lit(""))))
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", digest)
    first = pages.where(F.octet_length("html") >= REVISIT_BYTES).groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    refers = F.when(F.col("page_id").eqNullSafe(F.col("refers_to")), F.lit(None)).otherwise(F.col("refers_to"))
    planned = pages.join(first, "digest", "left").select("page_id", "url", "html", refers.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        files, root = file_system(folder)
        files.create_dir(root, recursive=True)
        name, out, at = f"pages-{context.partitionId():06d}-{context.taskAttemptId()}.warc.gz", None, 0
        for batch in batches:
            for part in slices(batch, "html"):
                out, rows = out or files.open_output_stream(f"{root}/{name}", compression=None), []
                for row in part.to_pylist():
                    data = gzip.compress(record(row["page_id"], row["url"], row["html"].encode(), row["refers_to"]), 4, mtime=0)
                    out.write(data)
                    rows.append((url_key(row["url"]), row["page_id"], f"{folder}/{name}", at, len(data)))
                    at += len(data)
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _arrow(), strict=True)], names=["key", "page_id", "file", "offset", "length"])
        if out:
            out.close()

    return stored(planned.mapInArrow(write, _INDEX), "captures")


def _arrow() -> tuple[pa.DataType, ...]:
    return pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()


def write_index(captures: DataFrame, folder: str | None = None) -> DataFrame:
    """Sort the captures into compressed blocks; returns the directory, one row per block.

    A directory row holds the ``first`` and ``last`` key of a block and its place:
    ``file``, ``offset``, ``length``. Captures of one URL may fill many blocks.
    """
    folder = folder or new_folder(captures.sparkSession, "capture-index")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        files, root = file_system(folder)
        files.create_dir(root, recursive=True)
        name, out, at = f"index-{context.partitionId():06d}-{context.taskAttemptId()}.gz", None, 0
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_LINES):
                rows = batch.slice(start, BLOCK_LINES).to_pylist()
                out = out or files.open_output_stream(f"{root}/{name}", compression=None)
                data = gzip.compress("\n".join(json.dumps(list(r.values())) for r in rows).encode(), mtime=0)
                out.write(data)
                row = (rows[0]["key"], rows[-1]["key"], f"{folder}/{name}", at, len(data))
                at += len(data)
                yield pa.record_batch([pa.array([x]) for x in row], names=["first", "last", "file", "offset", "length"])
        if out:
            out.close()

    ordered = captures.repartitionByRange("key", "page_id", "file", "offset").sortWithinPartitions("key", "page_id", "file", "offset")
    return stored(ordered.mapInArrow(write, "first string, last string, file string, offset long, length long"), "directory")


def _read(file: str, offset: int, length: int) -> bytes:
    folder, name = file.rsplit("/", 1)
    files, root = file_system(folder)
    with files.open_input_file(f"{root}/{name}") as source:
        source.seek(offset)
        return zlib.decompress(source.read(length), 31)


def find_captures(directory: DataFrame, urls: DataFrame) -> DataFrame:
    """Records of every capture of the given ``url`` values, read through the index.

    Each index file's part of the directory is searched for the keys that sort into
    its range. Then each block is unpacked once for all keys it may hold, and the
    records are read by their byte ranges. Returns ``page_id``, ``payload_bytes``,
    ``payload_digest``, ``record_type`` and ``refers_to``.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array([url_key(u) for u in batch.column(0).to_pylist()], pa.string())], names=["key"])

    wanted = urls.select("url").distinct().mapInArrow(keys, "key string").distinct()
    shards = directory.groupBy("file").agg(F.min("first").alias("first"), F.max("last").alias("last")).orderBy("first", "last").collect()
    lows, highs = [s["first"] for s in shards], [s["last"] for s in shards]

    def shards_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(k, i) for k in batch.column(0).to_pylist() for i in range(bisect_left(highs, k), bisect_right(lows, k))]
            yield pa.record_batch([pa.array([k for k, _ in rows], pa.string()), pa.array([shards[i]["file"] for _, i in rows], pa.string())], names=["key", "file"])

    blocks = directory.groupBy("file").agg(F.array_sort(F.collect_list(F.struct("offset", "length", "first", "last"))).alias("blocks"))
    asked = wanted.mapInArrow(shards_of, "key string, file string").groupBy("file").agg(F.array_sort(F.collect_list("key")).alias("keys"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                firsts, lasts, held = [b["first"] for b in row["blocks"]], [b["last"] for b in row["blocks"]], {}
                for key in row["keys"]:
                    for i in range(bisect_left(lasts, key), bisect_right(firsts, key)):
                        held.setdefault(i, []).append(key)
                for i, found in held.items():
                    b = row["blocks"][i]
                    yield pa.record_batch([pa.array([x]) for x in (row["file"], b["offset"], b["length"], found)], names=["file", "offset", "length", "keys"])

    places = blocks.join(asked, "file").mapInArrow(search, "file string, offset long, length long, keys array<string>")

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
        types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
        for batch in batches:
            for row in batch.to_pylist():
                keys = set(row["keys"])
                lines = map(json.loads, _read(row["file"], row["offset"], row["length"]).decode().split("\n"))
                found = [parse_record(_read(*line[2:])) for line in lines if line[0] in keys]
                yield pa.record_batch([pa.array([r[n] for r in found], t) for n, t in zip(names, types, strict=True)], names=list(names))

    # Rows are small, but each stands for many reads: a given number keeps Spark from merging them into few tasks.
    tasks = int(directory.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = places.repartition(tasks, "file", "offset")
    return spread.mapInArrow(fetch, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")
