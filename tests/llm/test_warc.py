from __future__ import annotations

import base64
import gzip
import hashlib
from collections import defaultdict
from pathlib import Path

import pytest

from kestrel.llm import warc
from kestrel.sources.tables import run_path

# Made-up pages, with payloads that look like record ends and headers.
PAGES = [(1, "http://a/ x", "<p>same</p>"), (2, None, "<p>same</p>"), (3, "http://b", None), (4, "http://c", ""),
         (5, "http://d", "a\r\n\r\nWARC/1.1\r\nb\r\n\r\n"), (6, "http://e", "é\n" * 5000), (9, "http://f", "<p>same</p>")]


def _expected(pages: list[tuple], min_bytes: int = 0) -> dict[int, tuple]:
    groups = defaultdict(list)
    for page, _, html in pages:
        groups[(html or "").encode()].append(page)
    out = {}
    for payload, ids in groups.items():
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        for page in ids:
            revisit = page != max(ids) and len(payload) >= min_bytes
            out[page] = (len(payload), digest, "revisit" if revisit else "response", max(ids) if revisit else None)
    return out


def _found(df) -> dict[int, tuple]:
    return {r["page_id"]: (r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in df.collect()}


def test_table_round_trip(spark, sf):
    pages = [tuple(r) for r in spark.read.parquet(f"{sf}/pages.parquet").select("page_id", "url", "html").collect()]
    assert _found(warc.page_archives(spark, sf)) == _expected(pages)


@pytest.mark.parametrize("min_bytes", [0, 20])
def test_payloads_come_back_whole(spark, min_bytes):
    df = spark.createDataFrame([(*p, "x", 0) for p in PAGES], "page_id long, url string, html string, refers_to string, original int")
    path = run_path(spark, "warc-test")
    warc.write_archives(df, path, "2026-11-01T00:00:00Z", min_bytes)
    records = warc.read_archives(spark, path)
    assert _found(warc.archived_pages(records)) == _expected(PAGES, min_bytes)
    wanted = {p: (html or "").encode() for p, _, html in PAGES}
    for r in records.where("record_type = 'response'").collect():
        assert bytes(r["payload"]) == wanted[r["page_id"]]


def test_files_are_plain_records(spark):
    path = run_path(spark, "warc-test")
    warc.write_archives(spark.createDataFrame(PAGES, "page_id long, url string, html string"), path, "2026-11-01T00:00:00Z")
    files = list(Path(path.removeprefix("file:")).glob("*.gz"))
    assert files
    for content in (gzip.decompress(f.read_bytes()) for f in files):
        assert not content or (content.startswith(b"WARC/1.1\r\n") and content.endswith(b"\r\n\r\n"))


def test_no_pages(spark):
    path = run_path(spark, "warc-test")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path, "2026-11-01T00:00:00Z")
    assert warc.archived_pages(warc.read_archives(spark, path)).count() == 0


def test_each_row_gives_one_record_whatever_its_page_id(spark):
    rows = [(None, "<p>a</p>"), (None, "<p>a</p>"), (7, "<p>a</p>"), (7, "<p>a</p>"), (7, "<p>b</p>"), (3, "<p>a</p>"), (None, "<p>c</p>")]
    path = run_path(spark, "warc-test")
    warc.write_archives(spark.createDataFrame([(p, None, h) for p, h in rows], "page_id long, url string, html string"), path, "2026-11-01T00:00:00Z")
    found = warc.archived_pages(warc.read_archives(spark, path)).collect()
    assert sorted((str(r["page_id"]), r["record_type"], r["refers_to"] or 0) for r in found) == [
        ("3", "revisit", 7), ("7", "response", 0), ("7", "response", 0), ("7", "response", 0),
        ("None", "response", 0), ("None", "revisit", 7), ("None", "revisit", 7)]


def test_archiving_again_gives_new_record_ids(spark):
    pages, ids = spark.createDataFrame(PAGES, "page_id long, url string, html string"), []
    for day in (1, 2):
        path = run_path(spark, "warc-test")
        warc.write_archives(pages, path, f"2026-11-0{day}T00:00:00Z")
        ids += [r["record_id"] for r in warc.read_archives(spark, path).select("record_id").collect()]
    assert len(set(ids)) == 2 * len(PAGES)
