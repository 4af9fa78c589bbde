"""Write crawled pages to WARC archives and read archives back, payloads always in chunks.

Both directions go through one table of chunks: a row holds a part of a record's payload, the record's
headers and the part's number. A payload of any length passes a task a chunk at a time, and its digest is
carried along, so the row of the last chunk knows length and digest of the whole. Archives are gzip files
with one member a record, as crawlers write them.
"""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote, urlparse

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.session import scratch_dir

#: Bytes of payload in a chunk.
CHUNK = 1 << 20
#: Payloads of fewer bytes are stored again rather than referred to.
LEAST = 100
#: Bytes of payload handed on at once.
BATCH = 4 * CHUNK
LINE_END = b"\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE = "urn:page:"

CHUNKS = (
    "record_id string, record_type string, target_uri string, refers_to string, payload_bytes long, "
    "payload_digest string, chunk_no long, last boolean, data binary, digest string"
)


def first_copies(payloads: DataFrame, least: int = LEAST) -> DataFrame:
    """page_id, payload_digest and first_id (the smallest page_id) of every later copy of a payload."""
    known = payloads.where(F.col("payload_bytes") >= least).select("page_id", "payload_digest")
    first = known.groupBy("payload_digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
    copies = known.join(first.where("copies > 1"), "payload_digest").where("page_id > first_id")
    return copies.select("page_id", "payload_digest", "first_id").distinct()


def page_chunks(pages: DataFrame, least: int = LEAST, chunk: int = CHUNK) -> DataFrame:
    """Pages (page_id, url, html) as chunks of records, the chunks of a record one after another.

    Of pages with equal html of at least ``least`` bytes, the one with the smallest page_id is a response
    and the others revisit it, without a payload of their own. Null html is an empty payload. A page
    without an id is always a response, and so is each row that repeats the id and html of one.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"))
    pages = pages.withColumns({"payload_bytes": F.length("payload").cast("long"), "payload_digest": F.sha2("payload", 256)})
    # Joined on the id as well: pages with one popular payload go to many tasks.
    pages = pages.join(first_copies(pages, least), ["page_id", "payload_digest"], "left")
    again = F.col("first_id").isNotNull()
    count = F.when(again, 1).otherwise(F.greatest(F.lit(1), F.ceil(F.col("payload_bytes") / chunk).cast("int")))
    size = F.when(again, 0).otherwise(chunk)
    parts = F.transform(
        F.sequence(F.lit(0), count - 1),
        lambda n: F.struct(
            n.cast("long").alias("chunk_no"), (n == count - 1).alias("last"),
            F.substring(F.col("payload"), (n * chunk + 1).cast("int"), size).alias("data"),
        ),
    )
    return pages.select(
        F.concat(F.lit(PAGE), F.coalesce(F.col("page_id").cast("string"), F.lit("null"))).alias("record_id"),
        F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"),
        F.concat(F.lit(PAGE), F.col("first_id").cast("string")).alias("refers_to"),
        "payload_bytes", "payload_digest", F.inline(parts),
    )


def _place(address: str) -> tuple[fs.FileSystem, str]:
    if urlparse(address).scheme in ("", "file"):
        return fs.LocalFileSystem(), address.removeprefix("file:").replace("//", "/")
    return fs.FileSystem.from_uri(address)


def _head(row: dict, date: str) -> bytes:
    """A record's headers and those of the answer that brought its payload."""
    answer = ["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", f"Content-Length: {row['payload_bytes']}"]
    inner = "\r\n".join([*answer, "", ""]).encode()
    again = row["record_type"] == "revisit"
    lines = ["WARC/1.1", f"WARC-Type: {row['record_type']}", f"WARC-Record-ID: <{row['record_id']}>", f"WARC-Date: {date}"]
    if row["target_uri"] is not None:
        # Characters that would end or break a header line are written as in addresses.
        target = "".join(quote(c) if c <= " " or c == "\x7f" else c for c in row["target_uri"])
        lines.append(f"WARC-Target-URI: {target}")
    if again:
        lines += [f"WARC-Refers-To: <{row['refers_to']}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    lines += [
        f"WARC-Payload-Digest: sha256:{row['payload_digest']}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(inner) + (0 if again else row['payload_bytes'])}",
    ]
    return "\r\n".join([*lines, "", ""]).encode() + inner


def write_archives(chunks: DataFrame, folder: str, date: dt.datetime | None = None) -> int:
    """Write one archive a task below ``folder``, which executors must reach; returns the number of records.

    A record's chunks must follow one another, as in :func:`page_chunks`. An archive appears under its name
    when it is complete. A task that runs again leaves the archive of its first complete run.
    """
    stamp = f"{date or dt.datetime.now(dt.timezone.utc):%Y-%m-%dT%H:%M:%SZ}"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, root = _place(folder)
        name = f"{root}/part-{TaskContext.get().partitionId():06d}.warc.gz"
        draft, out, records = f"{root}/_draft-{uuid.uuid4().hex}", None, 0
        for batch in batches:
            data = batch["data"]
            for number, row in enumerate(batch.drop_columns(["data"]).to_pylist()):
                if out is None:
                    place.create_dir(root, recursive=True)
                    out = place.open_output_stream(draft)
                if row["chunk_no"] == 0:
                    member = zlib.compressobj(3, wbits=31)
                    out.write(member.compress(_head(row, stamp)))
                    records += 1
                out.write(member.compress(data[number].as_buffer()))
                if row["last"]:
                    out.write(member.compress(2 * LINE_END) + member.flush())
        if out is not None:
            out.close()
            if place.get_file_info(name).type == fs.FileType.NotFound:
                place.move(draft, name)
            else:
                place.delete_file(draft)
        yield pa.record_batch({"records": pa.array([records], pa.int64())})

    return chunks.mapInArrow(write, "records long").agg(F.sum("records")).first()[0] or 0


def _headers(file: BinaryIO) -> tuple[dict[str, str], int]:
    """Headers up to the next empty line by lower-case name, and the bytes they take."""
    found, name, size = {}, None, 0
    while line := file.readline():
        size += len(line)
        text = line.decode("utf-8", "replace").rstrip("\r\n")
        if not text:
            break
        if text[0] in " \t" and name:  # a continued line
            found[name] += " " + text.strip()
        else:
            name, _, value = text.partition(":")
            name = name.lower()
            found[name] = value.strip()
    return found, size


def _records(file: BinaryIO, chunk: int) -> Iterator[dict]:
    """The chunk rows of an archive, read from start to end."""
    while line := file.readline():
        if line.strip() == b"":
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record begins with {line[:40]!r}")
        head, _ = _headers(file)
        left = int(head["content-length"])
        row = {
            "record_id": head.get("warc-record-id", "").strip("<>"),
            "record_type": head.get("warc-type"),
            "target_uri": head.get("warc-target-uri"),
            "refers_to": head["warc-refers-to"].strip("<>") if "warc-refers-to" in head else None,
            "payload_digest": head["warc-payload-digest"].rpartition(":")[2] if "warc-payload-digest" in head else None,
        }
        answer = {}
        if head.get("content-type", "").startswith("application/http"):
            answer, size = _headers(file)
            left -= size
        again = row["record_type"] == "revisit"
        row["payload_bytes"] = int(answer.get("content-length", left)) if again else left
        digest, number = hashlib.sha256(), 0
        while True:
            data = file.read(min(chunk, left))
            if len(data) < min(chunk, left):
                raise ValueError(f"record {row['record_id']} ends early")
            left -= len(data)
            digest.update(data)
            so_far = row["payload_digest"] if again else digest.hexdigest()
            yield {**row, "chunk_no": number, "last": not left, "data": data, "digest": so_far}
            number += 1
            if not left:
                break


def read_archives(spark: SparkSession, path: str, chunk: int = CHUNK) -> DataFrame:
    """All records of the WARC files (plain or gzip) at ``path`` as chunks; a task reads its files in order.

    ``digest`` is the SHA-256 of the payload up to the end of the chunk, so with ``last`` that of the whole;
    ``payload_digest`` is what the record's header says. A record without payload has one empty chunk; a
    revisit has length and digest of the payload that it refers to. Payloads are given as stored. A damaged
    or cut archive stops the job with an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in CHUNKS.split(", ")]
        for address in (a for batch in batches for a in batch["path"].to_pylist()):
            place, name = _place(address)
            with place.open_input_stream(name, compression=None) as stream:
                file = io.BufferedReader(stream, 1 << 16)
                if file.peek(2)[:2] == b"\x1f\x8b":
                    file = io.BufferedReader(gzip.GzipFile(fileobj=file), 1 << 16)
                rows, size = [], 0
                for row in _records(file, chunk):
                    rows.append(row)
                    size += len(row["data"]) + 1000
                    if size >= BATCH:
                        yield pa.RecordBatch.from_pylist(rows, SCHEMA).select(names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, SCHEMA).select(names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc*").load(path)
    return files.select("path").mapInArrow(read, CHUNKS)


_TYPES = {"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}
SCHEMA = pa.schema([(name, _TYPES[kind]) for name, kind in (field.split() for field in CHUNKS.split(", "))])


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the table ``pages``, read the archives back, and list each page's record.

    Returns page_id, payload_bytes and payload_digest (of the full payload), record_type, and refers_to (the
    page_id of the response that a revisit repeats).
    """
    archives = scratch_dir(spark, "archives")
    if not write_archives(page_chunks(spark.read.parquet(f"{folder}/pages.parquet")), archives):
        return spark.createDataFrame([], PAGE_RECORDS)
    return page_records(read_archives(spark, archives))


PAGE_RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def page_records(chunks: DataFrame) -> DataFrame:
    """One row for each record of a page, from the row of its last chunk."""
    number = {c: F.substr(F.col(c), F.lit(len(PAGE) + 1)).try_cast("long") for c in ("record_id", "refers_to")}
    return chunks.where("last").select(
        number["record_id"].alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"),
        "record_type", number["refers_to"].alias("refers_to"),
    )
