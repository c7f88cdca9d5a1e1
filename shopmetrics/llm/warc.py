"""Web pages to WARC archives and back."""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.llm.ranges import balanced_ranges, range_of

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(page: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page}')}>"


def record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A gzip member with one record; a revisit names the response with its payload instead of holding it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": record_id(page), "WARC-Date": date,
        "WARC-Target-URI": quote(url or f"urn:page:{page}", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}", "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block),
        "Page-ID": "" if page is None else page,
    } | ({} if refers_to is None else {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": record_id(refers_to), "Refers-To-Page-ID": refers_to})
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def store_of(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system that a Spark path is in, and the path there."""
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)


def write_archives(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z", file_bytes: int = 16 << 20,
                   range_bytes: int = 32 << 20, least_revisit_bytes: int = 0) -> DataFrame:
    """Write `pages` (page_id, url, html) as archives in the new folder `folder`; returns the manifest.

    Records lie in the order of page_id. Key ranges of about `range_bytes` of
    html are found by counting, a task writes each, and a file is closed once
    it holds `file_bytes` compressed; so the same pages give the same files,
    byte for byte. Files get a temporary name first and their own when they
    are complete, and a repeated task replaces them by equal ones. Readers go
    by the manifest (file, records, bytes), which is written last.

    Of pages with equal html of `least_revisit_bytes` or more, that with the
    smallest page_id is a response and the others are revisits of it. Null
    html is empty, a null url is replaced by a name, a page without page_id comes first. Repeated
    rows stay; other columns are ignored.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    size = F.octet_length(payload)
    sums = pages.select("page_id", F.sha1(payload).alias("sum"), size.alias("size")).where(size >= least_revisit_bytes)
    first = sums.groupBy("sum").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    notes = (sums.join(first, "sum").where("not page_id <=> refers_to and refers_to is not null")
             .select("page_id", F.col("sum").alias("url"), F.lit(None).cast("binary").alias("payload"), "refers_to").distinct())
    bounds, _ = balanced_ranges(pages.select("page_id", (size + 500).alias("size")), "page_id", "size", range_bytes)
    # A page's notes, which have no payload, sort just before it.
    rows = (pages.select("page_id", "url", payload.alias("payload"), F.lit(None).cast("long").alias("refers_to")).union(notes)
            .withColumn("range", range_of(F.col("page_id"), bounds)).repartitionById(len(bounds), F.col("range"))
            .sortWithinPartitions("page_id", F.col("payload").isNotNull(), "payload", "url"))

    def run(batches):
        store, root = store_of(folder)
        store.create_dir(f"{root}/data")
        store.create_dir(f"{root}/unfinished")
        made, out, note = [], None, {}

        def close():
            out.close()
            store.move(draft, made[-1][0])

        for batch in batches:
            for page, url, content, refers_to, part in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if content is None:
                    note = (note if note and page == note["page"] else {"page": page}) | {url: refers_to}
                    continue
                if out is None:
                    draft = f"{root}/unfinished/{uuid.uuid4().hex}"
                    made.append([f"{root}/data/{part:06d}-{len(made):04d}.warc.gz", 0, 0])
                    out = store.open_output_stream(draft, compression=None)
                known = note if note and page == note["page"] else {}
                packed = record(page, url, content, known.get(hashlib.sha1(content).hexdigest()), date)
                out.write(packed)
                made[-1][1:] = made[-1][1] + 1, made[-1][2] + len(packed)
                if made[-1][2] >= file_bytes:
                    close()
                    out = None
        if out is not None:
            close()
        names, records, sizes = zip(*made, strict=True) if made else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array([n.rpartition("/")[2] for n in names], pa.string()), pa.array(records, pa.int64()),
                                          pa.array(sizes, pa.int64())], names=["file", "records", "bytes"])

    rows.mapInArrow(run, "file string, records long, bytes long").write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


def records_in(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an archive."""
    with gzip.open(pa.BufferReader(data)) as file:
        while file.readline():
            head = dict(line.decode().rstrip("\r\n").split(": ", 1) for line in iter(file.readline, b"\r\n"))
            yield head, file.read(int(head["Content-Length"]))
            file.read(4)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """A row per record of the archives that the manifest in `folder` lists.

    page_id, url, payload_bytes, payload_digest, record_type, refers_to (a
    page_id), and html (null for a revisit). A response whose payload doesn't match its
    digest is an error. A file is one row while it is read, so `file_bytes` bounds the memory.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    shape = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, html string")
    if manifest.isEmpty():
        return spark.createDataFrame([], shape)
    files = spark.read.format("binaryFile").load(f"{folder}/data").withColumn("file", F.element_at(F.split("path", "/"), -1))

    def number(value: str | None) -> int | None:
        return int(value) if value else None

    def run(batches):
        for batch in batches:
            for data in batch.column(0):
                rows, held = [], 0
                for head, block in records_in(data.as_buffer()):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    stated, whole = head["WARC-Payload-Digest"].removeprefix("sha1:"), head["WARC-Type"] == "response"
                    if whole and digest(payload) != stated:
                        raise ValueError(f"payload of {head['WARC-Record-ID']} doesn't match its digest")
                    length = int(http.rpartition(b"Content-Length: ")[2])
                    rows.append((number(head["Page-ID"]), head["WARC-Target-URI"], length, stated, head["WARC-Type"],
                                 number(head.get("Refers-To-Page-ID")), payload.decode() if whole else None))
                    held += len(payload)
                    if held > 16 << 20:
                        yield pack(rows)
                        rows, held = [], 0
                yield pack(rows)

    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "html"]

    def pack(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names=names)

    return files.join(manifest, "file", "left_semi").select("content").mapInArrow(run, shape)
