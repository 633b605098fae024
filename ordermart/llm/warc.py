"""Web pages written to WARC archives and read back.

Pages are dealt to shards by ranges of their id, so that the same pages always
give the same files. Each task writes its shards in id order, begins a new
file once one has reached `FILE_BYTES` of compressed records, and computes
headers and digests anew. Files get a temporary name first. Spark's committed
list of finished files decides which of them are renamed; the manifest, which
is written last, names the archive's files. A task that fails or runs twice
leaves files that no list names.

Of several pages with an equal payload of at least `REVISIT_BYTES`, the one
with the largest id carries it and the others refer to it. Null html counts as
an empty payload, a page without an id is written in full, and rows with the
same id and payload are alike: all of them carry it, or all refer.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from bisect import bisect_right
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.scratch import stored
from ordermart.llm.sharding import minimax_cuts
from ordermart.sources.tables import new_run_folder

#: Html bytes that a shard holds, compressed bytes that a file reaches, and stretches of ids that shards consist of.
SHARD_BYTES, FILE_BYTES, STRETCHES = 64 << 20, 16 << 20, 1 << 16
REVISIT_BYTES = 1000
#: The pages have no fetch time of their own.
DATE = "1970-01-01T00:00:00Z"


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, as executors open it, and the path there."""
    local = re.sub(r"^file:/+", "/", path)
    return (fs.LocalFileSystem(), local) if local.startswith("/") else fs.FileSystem.from_uri(path)


def record(page: int | None, url: str | None, payload: bytes, digest: str, original: int | None) -> bytes:
    """One compressed record; with `original`, a revisit of that page."""
    kind = "response" if original is None else "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if original is None else b"")
    headers = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page}:{url}:{digest}')}>",
        "WARC-Date": DATE,
        "WARC-Target-URI": quote(url or f"urn:page:{page}", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "WARC-Block-Digest": f"sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if page is not None:
        headers["Page-ID"] = page
    if original is not None:
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        headers["Refers-To-Page-ID"] = original
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


def _marked(pages: DataFrame) -> tuple[DataFrame, int]:
    """Pages and, in front of each revisit, a row that names its original; with their shards."""
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    facts = stored(pages.select("page_id", F.sha1(html).alias("digest"), F.octet_length(html).alias("bytes")), "digests")
    repeated = (
        facts.where(F.col("bytes") >= REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.min("page_id").alias("first"))
        .where("first < original")
    )
    revisits = facts.join(repeated.select("digest", "original"), "digest").where("page_id < original").distinct()

    low, high, total = facts.agg(F.min("page_id"), F.max("page_id"), F.sum("bytes")).first()
    width = (high - low) // STRETCHES + 1 if low is not None else 1
    shards = int((total or 0) // SHARD_BYTES) + 1
    stretch = F.coalesce(F.floor((F.col("page_id") - (low or 0)) / width), F.lit(0)).cast("long")
    sizes = sorted(map(tuple, facts.groupBy(stretch.alias("stretch")).agg(F.sum("bytes")).collect()))
    cuts = minimax_cuts([n for _, n in sizes], shards)
    dealt = [(s, bisect_right(cuts, k)) for k, (s, _) in enumerate(sizes)]
    places = pages.sparkSession.createDataFrame(dealt, "stretch long, shard int")

    rows = pages.select("page_id", "url", F.col("html"), F.lit(None).cast("string").alias("digest"), F.lit(None).cast("long").alias("original"))
    marks = revisits.select("page_id", F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html"), "digest", F.col("original").cast("long"))
    # At most STRETCHES rows are broadcast.
    return rows.union(marks).withColumn("stretch", stretch).join(F.broadcast(places), "stretch").drop("stretch"), shards


def write_archive(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write `pages` (page_id, url, html) below `folder`; the manifest: name, records and bytes of each file."""
    marked, shards = _marked(pages)
    ordered = marked.repartition(shards, "shard").sortWithinPartitions("shard", "page_id", F.col("original").isNull(), "url", "html")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = file_system(folder)
        system.create_dir(f"{root}/temporary", recursive=True)
        out, name, temporary, records, size, shard, number = None, "", "", 0, 0, None, 0
        originals: dict[tuple, int] = {}

        def finished() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pylist([{"name": name, "temporary": temporary, "records": records, "bytes": size}])

        for batch in batches:
            for row in batch.to_pylist():
                page, payload = row["page_id"], (row["html"] or "").encode()
                if row["original"] is not None:
                    originals = {k: v for k, v in originals.items() if k[0] == page} | {(page, row["digest"]): row["original"]}
                    continue
                if out and (row["shard"] != shard or size >= file_bytes):
                    yield finished()
                    out, number = None, number + 1 if row["shard"] == shard else 0
                if not out:
                    shard, records, size = row["shard"], 0, 0
                    name = f"pages-{shard:06d}-{number:04d}.warc.gz"
                    temporary = f"temporary/{name}.{uuid.uuid4().hex}"
                    out = system.open_output_stream(f"{root}/{temporary}", compression=None)
                digest = hashlib.sha1(payload).hexdigest()
                data = record(page, row["url"], payload, digest, originals.get((page, digest)))
                out.write(data)
                records, size = records + 1, size + len(data)
        if out:
            yield finished()

    def rename(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = file_system(folder)
        for batch in batches:
            for row in batch.to_pylist():
                if system.get_file_info(f"{root}/{row['temporary']}").type == fs.FileType.File:
                    system.move(f"{root}/{row['temporary']}", f"{root}/{row['name']}")
            yield batch.drop_columns(["temporary"])

    written = stored(ordered.mapInArrow(write, "name string, temporary string, records long, bytes long"), "written")
    written.mapInArrow(rename, "name string, records long, bytes long").write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an open, decompressed archive."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the begin of a WARC record: {line[:40]!r}")
        headers = {}
        while (line := stream.readline().strip()):
            key, _, value = line.decode().partition(": ")
            headers[key] = value
        block = stream.read(int(headers["Content-Length"]))
        stream.read(4)
        yield headers, block


def read_archive(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Every record that the manifest's files hold: page_id, url, record_type,
    payload_bytes, payload_digest (hexadecimal), refers_to and payload, which
    is null for revisits and without `payloads`. A payload that differs from
    its digest is an error."""
    kinds = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"

    def parsed(headers: dict[str, str], block: bytes) -> dict:
        head, _, payload = block.partition(b"\r\n\r\n")
        digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
        revisit = headers["WARC-Type"] == "revisit"
        if not revisit and hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"damaged payload of {headers['WARC-Record-ID']}")
        return {
            "page_id": int(headers["Page-ID"]) if "Page-ID" in headers else None,
            "url": headers["WARC-Target-URI"],
            "record_type": headers["WARC-Type"],
            "payload_bytes": int(head.rpartition(b"Content-Length: ")[2]),
            "payload_digest": digest,
            "refers_to": int(headers["Refers-To-Page-ID"]) if revisit else None,
            "payload": payload if payloads and not revisit else None,
        }

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = file_system(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows = []
                with system.open_input_stream(f"{root}/{name}", compression=None) as raw, gzip.open(raw) as stream:
                    for headers, block in read_records(stream):
                        rows.append(parsed(headers, block))
                        if len(rows) == 256:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    fields = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(n, fields[t]) for n, t in (x.split() for x in kinds.split(", "))])
    manifest = spark.read.parquet(f"{folder}/manifest")
    return manifest.select("name").repartition(max(1, manifest.count()), "name").mapInArrow(read, kinds)


def archived_pages(pages: DataFrame) -> DataFrame:
    """Archive all pages in a new shared folder and list the records read back."""
    folder = new_run_folder(pages.sparkSession, "archive")
    write_archive(pages, folder)
    return read_archive(pages.sparkSession, folder, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
