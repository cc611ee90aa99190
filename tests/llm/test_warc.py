"""The archive data source: round trips, filters on headers, and broken files. All pages
are made up.
"""

from __future__ import annotations

import gzip
import io
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sessionlytics.llm import warc
from tests.compare import diff, duckdb_rows, spark_rows
from tests.conftest import data_root

SCHEMA = "page_id long, url string, html string, record_type string, payload int"
LONG = "é😀<p>\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 5


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_archived_pages_match_duckdb(spark, folder):
    tables_dir = os.path.join(data_root(), folder)
    got = spark_rows(warc.page_archives(spark, tables_dir))
    want = duckdb_rows(warc.ARCHIVED_PAGES_SQL, tables_dir, ["pages"])
    assert got == want, diff(got, want)


def test_payloads_survive_and_copies_become_revisits(spark, out_dir):
    pages = [(5, "http://a.example/x\r\ny", LONG), (3, None, LONG), (4, "u", LONG), (4, "u", LONG), (None, "u", LONG),
             (6, "u", None), (7, "u", ""), (8, "u", "short"), (9, "u", "short"), (10, "u", "z" * 3_000_000)]
    path = f"{out_dir}/archive"
    warc.archive_pages(spark.createDataFrame([(*p, "x", 1) for p in pages], SCHEMA), path)
    found = warc.archived_pages(spark, path).select("page_id", "record_type", "refers_to").collect()
    revisits = [(4, "revisit", 3), (4, "revisit", 3), (5, "revisit", 3), (None, "revisit", 3)]
    assert sorted(map(tuple, found), key=str) == sorted([*revisits, *[(i, "response", None) for i in (3, 6, 7, 8, 9, 10)]], key=str)
    records = spark.read.format("warc").load(path)
    texts = {r["record_id"]: r["payload"].decode() for r in records.where("record_type = 'response'").collect()}
    assert texts["<urn:page:3>"] == LONG and texts["<urn:page:6>"] == "" and len(texts["<urn:page:10>"]) == 3_000_000
    assert {r["payload_bytes"] for r in records.where("record_type = 'revisit'").collect()} == {len(LONG.encode())}


def test_empty_tables_and_folders(spark, out_dir):
    path = f"{out_dir}/archive"
    warc.archive_pages(spark.createDataFrame([], SCHEMA), path)
    assert warc.archived_pages(spark, path).count() == 0


# An archive as another tool may write it: other record types, folded and unusual headers.
FOREIGN = (
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    b"WARC/1.0\r\nwarc-type:response\r\nWARC-Target-URI: http://b.example/\r\n  page\r\nContent-Type: application/http;msgtype=response\r\n"
    b"Content-Length: 27\r\n\r\nHTTP/1.1 200 OK\r\nA: b\r\n\r\n\xff!\r\n\r\n"
)


@pytest.mark.parametrize("name", ["a.warc", "a.warc.gz"])
def test_foreign_archives_and_filters(spark, out_dir, name):
    with open(f"{out_dir}/{name}", "wb") as f:
        f.write(gzip.compress(FOREIGN[:61]) + gzip.compress(FOREIGN[61:]) if name.endswith("gz") else FOREIGN)
    warc.register(spark)
    records = spark.read.format("warc").load(out_dir)
    both = records.select("record_type", "payload", "target_uri").orderBy("record_type").collect()
    assert [tuple(r) for r in both] == [("response", b"\xff!", "http://b.example/ page"), ("warcinfo", b"hello", None)]
    uri = F.col("target_uri")
    for condition, n in [
        (F.col("record_type") == "response", 1), (F.col("record_type") != "response", 1), (F.col("record_type").isin("a", "warcinfo"), 1),
        (uri.isNull(), 1), (uri.isNotNull(), 1), (uri.startswith("http://b"), 1), (uri.contains("zz"), 0), (~uri.endswith("page"), 0),
        (uri.eqNullSafe("x"), 0), (F.col("payload_bytes") == 5, 1),
    ]:
        assert records.where(condition).count() == n, condition


def test_unwanted_payloads_are_passed_over():
    class Counting(io.BytesIO):
        taken = 0

        def read(self, n=-1):
            self.taken += n
            return super().read(n)

    stream = Counting(FOREIGN)
    assert [r["record_type"] for r in warc.read_records(stream, lambda row: row["record_type"] == "response")] == ["response"]
    assert stream.taken < 30


@pytest.mark.parametrize("content", [FOREIGN[:-20], FOREIGN[:20], b"no archive", FOREIGN[:55]])
def test_broken_files_are_errors(spark, out_dir, content):
    with open(f"{out_dir}/a.warc", "wb") as f:
        f.write(content)
    warc.register(spark)
    with pytest.raises(PySparkException):
        spark.read.format("warc").load(out_dir).collect()
