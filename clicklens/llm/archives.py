"""WARC archives of web pages, written with an index and read back by byte ranges."""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm.components import save
from clicklens.session import job_folder
from clicklens.sources.tables import read_table

INDEX_SCHEMA = ("record_id string, url string, digest string, file string, offset long, "
                "length long")
RECORD_SCHEMA = ("record_id string, url string, record_type string, refers_to string, "
                 "payload_bytes long, payload_digest string, payload binary")
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(key: str | None, url: str | None, payload: bytes, digest: str, first: str | None,
            date: str) -> bytes:
    """One archive record. A revisit repeats the head of the response but not its payload."""
    block = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             b"Content-Length: %d\r\n\r\n" % len(payload))
    head = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{key or ''}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha256:{digest}",
            "Content-Type: application/http; msgtype=response"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20]", lambda c: f"%{ord(c[0]):02X}", url))
    if first is None:
        block += payload
    else:
        head += [f"WARC-Refers-To: <urn:page:{first}>", f"WARC-Profile: {_PROFILE}"]
    head.append(f"Content-Length: {len(block)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url",
                   payload: str = "html", least_bytes: int = 100) -> DataFrame:
    """Write a record per page to compressed archives in ``folder`` and return their index.

    Of the pages with equal payloads of ``least_bytes`` or more, the one with the smallest key
    is a response; the others are revisits that refer to it. Every record is compressed by
    itself, so that it can be read alone. The index has ``record_id``, ``url``, ``digest``
    (SHA-256 of the payload), ``file``, ``offset`` and ``length`` of each; it is a table in
    ``folder``. A task that runs again writes a new file, and the index names only files of
    tasks that ended well.

    A null payload is empty. Blanks and control characters of a URL are written as percent
    codes; the index has the URL as it was. Pages that share the smallest key are all responses. An empty
    table gives an empty index.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    whole = F.coalesce(F.col(payload).cast("string"), F.lit(""))
    digests = pages.select(F.col(key).alias("key"), F.sha2(whole, 256).alias("digest"),
                           F.octet_length(whole).alias("size")).where(F.col("size") >= least_bytes)
    firsts = (digests.groupBy("digest").agg(F.min("key").alias("first"), F.count("*").alias("n"))
              .where("n > 1").select("digest", "first"))
    revisits = save(digests.join(firsts, "digest").where("key <> first")
                    .select("key", "first").distinct(), folder, "revisits")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(folder)
        name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
        out, offset = None, 0
        for batch in batches:
            rows = []
            for number, link, text, first in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    system.create_dir(f"{path}/archives", recursive=True)
                    out = system.open_output_stream(f"{path}/archives/{name}", compression=None)
                digest = hashlib.sha256(text).hexdigest()
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                data = packer.compress(_record(number, link, text, digest, first, date)) + packer.flush()
                out.write(data)
                rows.append((number, link, digest, name, offset, len(data)))
                offset += len(data)
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.string()) for c in list(zip(*rows))[:4]]
                    + [pa.array(c, pa.int64()) for c in list(zip(*rows))[4:]],
                    names=["record_id", "url", "digest", "file", "offset", "length"])
        if out is not None:
            out.close()

    rows = pages.join(revisits, pages[key] == revisits["key"], "left").select(
        pages[key].cast("string"), pages[url], whole.cast("binary").alias("payload"),
        revisits["first"].cast("string"))
    return save(rows.mapInArrow(run, INDEX_SCHEMA), folder, "index")


def _parse(data: bytes) -> tuple:
    head, _, block = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    page = lambda name: fields[name][len("<urn:page:"):-1] or None if name in fields else None
    return (page("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"],
            page("WARC-Refers-To"), size, digest, None if revisit else payload)


def read_archives(selected: DataFrame, folder: str, gap: int = 1 << 16, most: int = 8 << 20
                  ) -> DataFrame:
    """The records that the rows of ``selected``, taken from the index, point to.

    Tasks read stretches of the archives in order. Records that lie less than ``gap`` bytes
    apart are fetched by one read of about ``most`` bytes. Payloads are checked against their
    digests; revisits have none of their own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(folder)

        def fetch(ranges: list[tuple[str, int, int]]) -> pa.RecordBatch:
            name, begin, _ = ranges[0]
            with system.open_input_file(f"{path}/archives/{name}") as file:
                data = file.read_at(ranges[-1][1] + ranges[-1][2] - begin, begin)
            rows = [_parse(data[a - begin:a - begin + n]) for _, a, n in ranges]
            kinds = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)],
                names=["record_id", "url", "record_type", "refers_to", "payload_bytes",
                       "payload_digest", "payload"])

        ranges: list[tuple[str, int, int]] = []
        for batch in batches:
            for name, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if ranges and (name != ranges[0][0] or offset + length - ranges[0][1] > most
                               or offset - ranges[-1][1] - ranges[-1][2] > gap):
                    yield fetch(ranges)
                    ranges = []
                ranges.append((name, offset, length))
        if ranges:
            yield fetch(ranges)

    stretch = F.floor(F.col("offset") / (4 * most))
    # A fixed number of tasks: the index is small, so Spark would join its partitions into few,
    # but each of its rows stands for a whole record to read.
    tasks = int(selected.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (selected.select("file", "offset", "length").repartition(tasks, "file", stretch)
            .sortWithinPartitions("file", "offset").mapInArrow(run, RECORD_SCHEMA))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as it comes back from the archives."""
    folder = job_folder(spark, "archives")
    index = write_archives(read_table(spark, tables_dir, "pages"), folder)
    return read_archives(index, folder).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest",
        "record_type", F.col("refers_to").cast("long").alias("refers_to"))
