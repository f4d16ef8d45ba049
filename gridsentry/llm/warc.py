"""Web pages as WARC archives, the same files for the same pages every time.

Pages are cut into ranges of their id by a histogram of bytes, sorted, and
written as gzip members to files that roll at a compressed size. HTTP headers
and digests are made anew. Of equal payloads one is stored; the others become
revisit records that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridsentry.llm.files import NewFile, committed, located
from gridsentry.llm.storage import read_table, stored
from gridsentry.session import scratch_folder

REVISIT_BYTES = 1000  # smaller payloads are always stored
ROLL_BYTES = 256 << 20  # compressed size at which a file is closed
RANGE_BYTES = 256 << 20  # payload bytes of one id range, with LEAST_RANGES ranges at least
LEAST_RANGES = 64
BUCKETS = 4096  # of the histogram that cuts the ranges
DATE = "1970-01-01T00:00:00Z"  # pages carry no crawl time
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def id_ranges(sizes: DataFrame) -> DataFrame:
    """``bucket`` and ``shard``: consecutive buckets of ids with about equal bytes.

    ``sizes`` has a ``bucket`` and a ``size`` per page; the result has at most
    ``BUCKETS`` rows.
    """
    buckets = sizes.groupBy("bucket").agg(F.sum("size").alias("bytes"))
    total = F.sum("bytes").over(Window.partitionBy(F.lit(1)))
    upto = F.sum("bytes").over(Window.partitionBy(F.lit(1)).orderBy("bucket")) - F.col("bytes")
    wide = F.greatest(F.lit(1.0), F.least(F.lit(float(RANGE_BYTES)), total / LEAST_RANGES))
    return buckets.select("bucket", F.floor(upto / wide).cast("int").alias("shard"))


def record(page_id, url: str | None, payload: bytes, refers_to, copy: int) -> bytes:
    """One WARC record; ``refers_to`` makes it a revisit, ``copy`` tells rows with one id apart."""
    kind = "response" if refers_to is None else "revisit"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if refers_to is None else http
    digest = lambda data: "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
    name = f"urn:page:{'' if page_id is None else page_id}"
    lines = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <{name}{f':{copy}' if copy else ''}>",
        f"WARC-Target-URI: {''.join((url or name).splitlines())}",
        f"WARC-Date: {DATE}",
        f"WARC-Payload-Digest: {digest(payload)}",
        f"WARC-Block-Digest: {digest(block)}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines += [f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` to WARC files; returns their manifest.

    A null payload is empty. Of equal payloads of at least ``REVISIT_BYTES``
    the page with the largest id is stored (of its repeated rows the first);
    pages without an id are never referred to. Other columns are not read.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), payload.alias("payload"))
    low, high = pages.agg(F.min("page_id"), F.max("page_id")).first()
    width = max(1, -(-((high or 0) - (low or 0) + 1) // BUCKETS))
    bucket = F.coalesce(F.floor((F.col("page_id") - (low or 0)) / width), F.lit(-1)).cast("int")
    digest, size = F.unhex(F.sha1("payload")), F.octet_length("payload")
    marks = stored(rows.select("page_id", digest.alias("digest"), size.alias("size"), bucket.alias("bucket")), "page-digests")
    ranges = stored(id_ranges(marks), "id-ranges")
    large = marks.where(F.col("size") >= REVISIT_BYTES)
    origin = large.groupBy("digest").agg(F.max("page_id").alias("origin"), F.count("*").alias("n")).where("n > 1 and origin is not null")
    # A mark sorts before its page and says what the page repeats, so payloads are shuffled once only.
    repeats = large.join(origin.drop("n"), "digest").select(
        "bucket", "page_id", "digest", F.lit(None).cast("string").alias("url"), F.lit(None).cast("binary").alias("payload"), "origin"
    )
    whole = rows.select(
        bucket.alias("bucket"), "page_id", digest.alias("digest"), "url", "payload", F.lit(None).cast("long").alias("origin")
    )
    every = repeats.unionByName(whole).join(F.broadcast(ranges), "bucket")  # BUCKETS rows at most
    shards = (ranges.agg(F.max("shard")).first()[0] or 0) + 1
    ordered = every.repartitionById(shards, F.col("shard")).sortWithinPartitions(
        "shard", "page_id", "digest", F.col("payload").isNotNull(), "url"
    )

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = shard = last = None
        number = copy = records = 0
        done: list[dict] = []

        def close() -> None:
            file.stream.close()
            done.append({"temporary": file.temporary, "name": file.name, "records": records, "bytes": file.size})

        for row in (row for batch in batches for row in rows_of(batch)):
            if (row["page_id"], row["digest"]) != last:
                copy = 0 if last is None or last[0] != row["page_id"] else copy
                last, origin, stored_here = (row["page_id"], row["digest"]), None, False
            if row["payload"] is None:
                origin = row["origin"]
                continue
            if file is None or shard != row["shard"] or file.size >= ROLL_BYTES:
                if file is not None:
                    close()
                number = number + 1 if shard == row["shard"] else 0
                shard, records = row["shard"], 0
                file = NewFile(folder, f"pages-{shard:06d}-{number:04d}.warc.gz")
            refers_to = origin if origin is not None and (origin != row["page_id"] or stored_here) else None
            stored_here = True
            packed = gzip.compress(record(row["page_id"], row["url"], row["payload"], refers_to, copy), 6, mtime=0)
            file.write(packed)
            copy += 1
            records += 1
        if file is not None:
            close()
            yield pa.RecordBatch.from_pylist(done)

    return committed(ordered.mapInArrow(write, "temporary string, name string, records long, bytes long"), folder)


def rows_of(batch: pa.RecordBatch, at_once: int = 256) -> Iterator[dict]:
    for start in range(0, batch.num_rows, at_once):
        yield from batch.slice(start, at_once).to_pylist()


def records_in(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an open archive, one at a time."""
    while line := stream.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := stream.readline().decode()).strip():
            name, _, value = line.partition(":")
            headers[name] = value.strip()
        yield headers, stream.read(int(headers["Content-Length"]))


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """What the archives say of each page; payloads are checked against their digests."""

    def read(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        page = lambda name: int(n) if (n := name.strip("<>").split(":")[2]) else None
        for name in (name for frame in frames for name in frame["name"]):
            found = []
            system, path = located(f"{folder}/{name}")
            with system.open_input_stream(path, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                for headers, block in records_in(stream):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    size = int(http.rpartition(b"Content-Length: ")[2])
                    digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:"))
                    if headers["WARC-Type"] == "response" and (len(payload), hashlib.sha1(payload).digest()) != (size, digest):
                        raise ValueError(f"{name}: {headers['WARC-Record-ID']} doesn't match its digest")
                    refers_to = page(headers["WARC-Refers-To"]) if "WARC-Refers-To" in headers else None
                    found.append((page(headers["WARC-Record-ID"]), size, digest.hex(), headers["WARC-Type"], refers_to))
                    if len(found) == 10_000:
                        yield pd.DataFrame(found, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})
                        found = []
            yield pd.DataFrame(found, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})

    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    columns = [c.split()[0] for c in schema.split(", ")]
    files = manifest.select("name").repartition(max(1, manifest.count()), "name")
    return files.mapInPandas(read, schema)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and return what reading them back gives."""
    folder = scratch_folder(spark, "warc")
    return read_archives(write_archives(read_table(spark, data_dir, "pages"), folder), folder)
