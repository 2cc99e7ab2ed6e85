"""WARC archives with a two-level capture index.

Pages are sorted by reversed-host URL key and written as compressed WARC records, a file per
task. Pages whose payload an earlier page already has become revisit records. The index holds
the sorted keys in compressed blocks; a sparse directory names the first key of each block. A
lookup binary-searches the directory, opens one block and reads one range of one archive. Only
the directory is held in memory as a whole. Blocks hold ``BLOCK_RECORDS`` pages, and in large
archives as many as the square root of all, so that blocks and directory grow equally slowly.

The archive folder must be shared by all machines. Files get new names at every attempt, and
only those of successful tasks are in the index, so a lost executor leaves the index right.

Defined results: a NULL page is an empty payload, a NULL URL has the empty key. Of equal
payloads the smallest page_id is the response; rows that repeat that page_id are responses too.
"""

from __future__ import annotations

import base64
import hashlib
import json
import math
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runalerts.session import frozen, maybe_broadcast

BLOCK_RECORDS = 3000
BROADCAST_ROWS = 1_000_000
RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
_KINDS = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()),
])
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def url_key(url: str | None) -> str:
    """Sort key with the host reversed: ``https://www.a.example/x?y`` gives ``example,a)/x?y``."""
    found = re.match(r"(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)(?::\d*)?([^#]*)", (url or "").strip(), re.I)
    host = found[1].lower().removeprefix("www.")
    return ",".join(reversed(host.split("."))) + ")" + (found[2] or "/") if host else ""


def _url_keys(column: pa.Array) -> pa.Array:
    return pa.array([url_key(u) for u in column.to_pylist()], pa.string())


def _record(row: dict) -> bytes:
    """One compressed WARC record."""
    payload = (row["html"] or "").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    revisit = row["first_id"] is not None and row["first_id"] != row["page_id"]
    body = _HTTP if revisit else _HTTP + payload
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": re.sub(r"[\r\n]", "", row["url"] or ""),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": row["page_id"],
        "Payload-Length": len(payload),
        "Refers-To-Page-ID": row["first_id"] if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + body + b"\r\n\r\n") + packer.flush()


def _parse(record: bytes) -> dict:
    """The fields of RECORD from one compressed record."""
    raw = zlib.decompress(record, wbits=31)
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    number = lambda name: int(fields[name]) if name in fields else None
    return {
        "page_id": number("Page-ID"), "url": fields["WARC-Target-URI"], "payload_bytes": number("Payload-Length"),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"), "record_type": fields["WARC-Type"],
        "refers_to": number("Refers-To-Page-ID"), "payload": None if fields["WARC-Type"] == "revisit" else payload,
    }


def write_archive(pages: DataFrame, folder: str) -> DataFrame:
    """Write page_id, url and html as WARC files below ``folder``; returns the index.

    The index has a row per block: block (its number in key order), first_key, file, start, end
    and entries (compressed lines of key, page id, offset and length).
    """
    size = max(BLOCK_RECORDS, math.isqrt(pages.count()))
    digest = F.sha1(F.coalesce(F.col("html").cast("string"), F.lit("")))
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    pages = pages.withColumn("digest", digest).withColumn("key", F.arrow_udf(_url_keys, "string")("url"))
    copies = pages.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    pages = pages.join(maybe_broadcast(frozen(copies.drop("n")), BROADCAST_ROWS), "digest", "left").drop("digest")
    ordered = pages.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name, at, entries, first, out = f"{uuid.uuid4().hex}.warc.gz", 0, [], 0, None

        def block() -> pa.RecordBatch:
            lines = "\n".join(json.dumps(e) for e in entries).encode()
            row = {"first_key": entries[0][0], "first_page": entries[0][1], "file": name, "start": first, "end": at, "entries": zlib.compress(lines)}
            return pa.RecordBatch.from_pylist([row], schema=kinds)

        kinds = pa.schema([("first_key", pa.string()), ("first_page", pa.int64()), ("file", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("entries", pa.binary())])
        for batch in batches:
            out = out or store.open_output_stream(f"{path}/{name}", compression=None)
            for i in range(len(batch)):
                row = {c: batch.column(c)[i].as_py() for c in batch.schema.names}
                record = _record(row)
                out.write(record)
                entries.append((row["key"], row["page_id"], at, len(record)))
                at += len(record)
                if len(entries) == size:
                    yield block()
                    entries, first = [], at
        if out:
            out.close()
        if entries:
            yield block()

    return frozen(ordered.mapInArrow(write, "first_key string, first_page long, file string, start long, end long, entries binary"))


def find_captures(index: DataFrame, folder: str, urls: DataFrame) -> DataFrame:
    """The records of the URLs in column ``url``, in the columns of RECORD.

    A binary search of the directory names the blocks that can hold a key, and one in the block gives the
    ranges to read. Keys are looked up in the order of the blocks, so that each block is opened once.
    """
    name = F.concat_ws(":", "file", "start")
    rows = index.select("first_key", name.alias("block")).orderBy("first_key", "first_page").collect()
    directory, names = [r.first_key for r in rows], [r.block for r in rows]

    def blocks(column: pa.Array) -> pa.Array:
        return pa.array(
            [names[max(0, bisect_left(directory, k) - 1) : bisect_right(directory, k)] for k in column.to_pylist()], pa.list_(pa.string())
        )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        source, entries, keys, found = None, [], [], []
        for batch in batches:
            for row in batch.to_pylist():
                if row["entries"] is not None:
                    if source:
                        source.close()
                    source = store.open_input_file(f"{path}/{row['file']}")
                    entries = [json.loads(line) for line in zlib.decompress(row["entries"]).decode().split("\n")]
                    keys = [e[0] for e in entries]
                    continue
                for _, _, at, size in entries[bisect_left(keys, row["key"]) : bisect_right(keys, row["key"])]:
                    found.append(_parse(source.read_at(size, at)))
                    if len(found) == 200:
                        yield pa.RecordBatch.from_pylist(found, schema=_KINDS)
                        found.clear()
        if source:
            source.close()
        if found:
            yield pa.RecordBatch.from_pylist(found, schema=_KINDS)

    wanted = urls.select(F.arrow_udf(_url_keys, "string")("url").alias("key")).distinct()
    wanted = wanted.withColumn("block", F.explode(F.arrow_udf(blocks, "array<string>")("key")))
    opened = index.select(name.alias("block"), "file", "entries").unionByName(wanted, allowMissingColumns=True)
    in_blocks = opened.repartition(max(1, len(names)), "block").sortWithinPartitions("block", F.col("entries").isNull())
    return in_blocks.select("key", "file", "entries").mapInArrow(read, RECORD)
