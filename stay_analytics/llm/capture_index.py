"""Store pages as WARC archives and find them through a two-level index.

Archives hold one gzip member per record, so a record is read alone by its
byte range. The index has an entry per record, sorted by reversed host and
path and compressed in blocks. The first and last key of each block form a
sparse directory: a look-up picks the blocks by their keys, searches the
sorted entries within, and reads only the byte ranges found.
"""

from __future__ import annotations

import bisect
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stay_analytics.llm.url_filters import host_key, url_host
from stay_analytics.session import checkpoint_root

# Payloads of at least this size are stored once; later copies refer to the first.
REVISIT_BYTES = 100
ARCHIVE_BYTES = 1_000_000_000
BLOCK_ENTRIES = 3_000
# Byte range of an archive that one group of reads covers.
READ_BYTES = 32_000_000

ENTRY = "key string, page_id long, archive string, offset long, length long"
CAPTURE = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary"


def url_key(url: Column) -> Column:
    """Sort key of a URL: host labels from the last to the first, then the rest."""
    rest = F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*(?s:(.*))$", 1)
    return F.coalesce(F.concat(host_key(url_host(url)), F.lit(")"), rest), F.lit(")"))


def _record(page_id, url, payload: bytes, digest: str, first, date: str) -> bytes:
    """One WARC record; with ``first`` it only refers to that page's record."""
    kind = "response" if first is None else "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    lines = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        # Line breaks would end the header.
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    lines.append(f"WARC-Payload-Digest: sha256:{digest}")
    if first is not None:
        lines += [f"WARC-Refers-To: <urn:page:{first}>", "WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def _writer(folder: str, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        out, size, name = None, 0, ""
        for batch in batches:
            entries = []
            for row in zip(*(batch.column(c).to_pylist() for c in ("key", "page_id", "url", "payload", "digest", "first"))):
                key, page_id, url, payload, digest, first = row
                if out is None:
                    # A name of its own, so that a repeated task never writes over a file in use.
                    name, size = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                packer = zlib.compressobj(4, zlib.DEFLATED, 31)
                member = packer.compress(_record(page_id, url, payload, digest, first, date)) + packer.flush()
                out.write(member)
                entries.append((key, page_id, name, size, len(member)))
                size += len(member)
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
            if entries:
                yield _batch(entries, ENTRY)
        if out is not None:
            out.close()

    return write


_ARROW = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names, kinds = zip(*(column.split() for column in schema.split(", ")))
    return pa.record_batch([pa.array(values, _ARROW[kind]) for values, kind in zip(zip(*rows), kinds)], list(names))


def _index_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress sorted entries in blocks; each block's first and last key stay readable."""
    entries: list[list] = []

    def block() -> tuple:
        return entries[0][0], entries[-1][0], len(entries), zlib.compress("\n".join(map(json.dumps, entries)).encode(), 6)

    for batch in batches:
        for row in batch.to_pylist():
            entries.append(list(row.values()))
            if len(entries) == BLOCK_ENTRIES:
                yield _batch([block()], "first_key string, last_key string, entries long, block binary")
                entries = []
    if entries:
        yield _batch([block()], "first_key string, last_key string, entries long, block binary")


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.column("block").to_pylist():
            yield _batch([tuple(json.loads(line)) for line in zlib.decompress(block).split(b"\n")], ENTRY)


def parse_record(record: bytes) -> tuple:
    """Page id, payload size, digest, record type, page referred to, URL and payload of a record."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(x) if (x := fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")) else None
    url = fields.get("WARC-Target-URI")
    if fields["WARC-Type"] == "revisit":
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
        return page("WARC-Record-ID"), size, fields["WARC-Payload-Digest"].removeprefix("sha256:"), "revisit", page("WARC-Refers-To"), url, None
    return page("WARC-Record-ID"), len(payload), hashlib.sha256(payload).hexdigest(), "response", None, url, payload


def _reader(folder: str, payloads: bool):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        name, source = None, None
        for batch in batches:
            rows = []
            for archive, offset, length in zip(*(batch.column(c).to_pylist() for c in ("archive", "offset", "length"))):
                if archive != name:
                    name, source = archive, store.open_input_file(f"{root}/{archive}")
                row = parse_record(zlib.decompress(source.read_at(length, offset), 31))
                rows.append(row if payloads else (*row[:-1], None))
            if rows:
                yield _batch(rows, CAPTURE)

    return read


def write_archive(pages: DataFrame, folder: str) -> None:
    """Write pages (``page_id``, ``url``, ``html``) as WARC archives with an index.

    Payloads are the html in UTF-8, empty for null. Of equal payloads with at
    least 100 bytes, the one with the smallest page id is stored, and the
    others become revisit records; smaller ones are all stored. If rows repeat
    a page id with the same payload, each is stored. A null URL gets an index
    key of its own, and an empty table gives an empty index.
    """
    spark = pages.sparkSession
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(f"{root}/archives")
    rows = pages.select(
        url_key(F.col("url")).alias("key"), F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    firsts = rows.where(F.octet_length("payload") >= REVISIT_BYTES).groupBy("digest").agg(F.min("page_id").alias("first"))
    records = rows.join(firsts.hint("shuffle_hash"), "digest", "left")
    records = records.withColumn("first", F.when(F.col("first") != F.coalesce("page_id", F.lit(-1)), F.col("first")))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    # The entries are stored at once: reading them again must not write the archives again.
    records.mapInArrow(_writer(f"{folder}/archives", date), ENTRY).write.parquet(f"{folder}/entries")
    entries = spark.read.parquet(f"{folder}/entries").repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    entries.mapInArrow(_index_blocks, "first_key string, last_key string, entries long, block binary").write.parquet(f"{folder}/index")


def read_archive(spark: SparkSession, folder: str, payloads: bool = False) -> DataFrame:
    """Read every indexed record back by its byte range; payloads only if asked for."""
    entries = spark.read.parquet(f"{folder}/index").select("block").mapInArrow(_entries, ENTRY)
    near = entries.withColumn("range", F.floor(F.col("offset") / READ_BYTES)).repartition("archive", "range")
    return near.sortWithinPartitions("archive", "offset").mapInArrow(_reader(f"{folder}/archives", payloads), CAPTURE)


def find_captures(spark: SparkSession, folder: str, url: str) -> list[dict]:
    """All captures of one URL: its blocks by the directory, then a binary search in each."""
    key = spark.range(1).select(url_key(F.lit(url)).alias("key")).first().key
    index = spark.read.parquet(f"{folder}/index").where((F.col("first_key") <= key) & (F.col("last_key") >= key))
    store, root = fs.FileSystem.from_uri(f"{folder}/archives")
    found, names = [], [column.split()[0] for column in CAPTURE.split(", ")]
    for row in index.select("block").toLocalIterator():
        entries = [json.loads(line) for line in zlib.decompress(row.block).split(b"\n")]
        at = bisect.bisect_left(entries, key, key=lambda entry: entry[0])
        while at < len(entries) and entries[at][0] == key:
            _, _, archive, offset, length = entries[at]
            with store.open_input_file(f"{root}/{archive}") as source:
                found.append(dict(zip(names, parse_record(zlib.decompress(source.read_at(length, offset), 31)))))
            at += 1
    return found


def archive_round_trip_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive the pages of a folder of tables and list what the archives hold.

    The archives stay in a new folder below the session's checkpoint folder.
    """
    root = checkpoint_root(spark)
    folder = f"{root if '://' in root or root.startswith('file:') else 'file://' + root}/captures-{uuid.uuid4().hex}"
    write_archive(spark.read.parquet(f"{base_dir}/pages.parquet"), folder)
    return read_archive(spark, folder).drop("payload")
