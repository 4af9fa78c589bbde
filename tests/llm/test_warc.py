"""Exact round trips of pages through WARC archives, on small pages that each test builds."""

from __future__ import annotations

import gzip
import hashlib
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from faultline.llm import warc

LONG = "line\r\n\r\nWARC/1.1\r\nλ" * 4000  # looks like the start of a record
PAGES = [
    (5, "http://a.example/x", "p" * 100), (3, "http://b.example/", "p" * 100), (9, None, "p" * 100), (3, "again", "p" * 100),
    (10, "http://a.example/\r\nWARC-Type: x", "p" * 99), (11, "http://é.example/", "p" * 99), (12, "http://c.example/", None),
    (13, "", ""), (14, "u", LONG), (2, "u", LONG), (None, "u", LONG), (15, "u", "\x00\r\n\r\n" * 30),
]


@pytest.fixture()
def pages(spark):
    rows = [(i, url, html, "mine") for i, url, html in PAGES]
    return spark.createDataFrame(rows, "page_id long, url string, html string, refers_to string").repartition(3)


def _expected():
    first = {}
    for page_id, _, html in PAGES:
        if page_id is not None and len((html or "").encode()) >= 100:
            first[html] = min(first.get(html, page_id), page_id)
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        to = first.get(html) if page_id is not None else None
        kind = ("revisit", to) if to is not None and page_id > to else ("response", None)
        yield page_id, len(payload), hashlib.sha256(payload).hexdigest(), *kind


@pytest.mark.parametrize("chunk", [7, 1 << 20])
def test_pages_come_back_exactly(spark, pages, workdir, chunk):
    folder = os.path.join(workdir, "archives")
    assert warc.write_archives(warc.page_chunks(pages, chunk=chunk * 1000), folder) == len(PAGES)
    chunks = warc.read_archives(spark, folder, chunk=chunk * 1000)
    assert Counter(tuple(r) for r in warc.page_records(chunks).collect()) == Counter(_expected())
    rows = chunks.where("record_type = 'response'").collect()
    if chunk == 7:
        assert max(r["chunk_no"] for r in rows) > 5 and max(len(r["data"]) for r in rows) == 7000
    payload = {}
    for row in sorted(rows, key=lambda r: r["chunk_no"]):
        if row["record_id"] in ("urn:page:2", "urn:page:15", "urn:page:10"):
            payload[row["record_id"]] = payload.get(row["record_id"], b"") + bytes(row["data"])
            assert row["digest"] == hashlib.sha256(payload[row["record_id"]]).hexdigest()
            assert not row["last"] or row["digest"] == row["payload_digest"]
    assert payload == {"urn:page:2": LONG.encode(), "urn:page:15": b"\x00\r\n\r\n" * 30, "urn:page:10": b"p" * 99}
    targets = {r["record_id"]: r["target_uri"] for r in rows}
    assert targets["urn:page:10"] == "http://a.example/%0D%0AWARC-Type:%20x" and targets["urn:page:11"] == "http://é.example/"


def test_a_repeated_task_leaves_each_record_once(spark, pages, workdir):
    chunks = warc.page_chunks(pages)
    warc.write_archives(chunks, workdir)
    warc.write_archives(chunks, workdir)
    assert warc.page_records(warc.read_archives(spark, workdir)).count() == len(PAGES)
    assert not [name for name in os.listdir(workdir) if name.startswith("_draft")]


def test_archives_of_other_writers_are_read(spark, workdir):
    """Plain files, lower-case headers, continued lines, and records without an HTTP answer."""
    record = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nwarc-target-uri: http://a\r\n /b\r\ncontent-length: 5\r\n\r\nhello\r\n\r\n"
    with open(os.path.join(workdir, "a.warc"), "wb") as file:
        file.write(record * 2)
    with open(os.path.join(workdir, "b.warc.gz"), "wb") as file:
        file.write(gzip.compress(record) + gzip.compress(record))
    rows = warc.read_archives(spark, workdir).collect()
    assert len(rows) == 4
    assert {(r["record_type"], r["target_uri"], bytes(r["data"]), r["payload_digest"]) for r in rows} == {
        ("resource", "http://a /b", b"hello", None)}
    with open(os.path.join(workdir, "c.warc"), "wb") as file:
        file.write(record[:-7])
    with pytest.raises(Exception, match="ends early"):
        warc.read_archives(spark, workdir).collect()


def test_an_empty_table_makes_no_archive(spark, pages, workdir):
    assert warc.write_archives(warc.page_chunks(pages.where(F.lit(False))), workdir) == 0
    assert os.listdir(workdir) == []
