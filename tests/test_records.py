from __future__ import annotations

import csv

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from kestrel.plans import ratings
from kestrel.sources import tables
from kestrel.sources.records import csv_records_scan

SCHEMA = StructType([StructField("k", LongType()), StructField("a", StringType()), StructField("b", StringType())])


@pytest.mark.parametrize("encoding, line_end", [("gb18030", "\n"), ("utf-8", "\r\n"), ("latin-1", "\n")])
def test_records_that_cross_cuts(spark, tmp_path, encoding, line_end):
    # Made-up texts with everything that CSV readers stumble over.
    texts = ["plain", 'say "hi", ok', "two\nlines\n\n", "back\\slash\\", "", None, " blanks ", '"', "\r\n\t", "x" * 700]
    texts += ["词典，中文\n第二行", "𠮷𝄞 beyond", "ſ€"] if encoding != "latin-1" else ["naïve\ncafé"]
    rows = [(i, texts[i % len(texts)], texts[(i * 7 + 3) % len(texts)]) for i in range(400)]
    quoted = lambda v: "" if v is None else '"' + str(v).replace('"', '""') + '"'
    lines = ["k,a,b", *(",".join(map(quoted, r)) for r in rows)]
    (tmp_path / "export.csv").write_bytes(line_end.join(lines).encode(encoding))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        found = sorted(tuple(r) for r in csv_records_scan(spark, str(tmp_path), SCHEMA, encoding).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found == rows


def test_broken_lines_are_quarantined(spark, tmp_path, monkeypatch):
    # Made-up export with lines that don't fit.
    lines = [["userId", "movieId", "rating", "timestamp"], ["1", "2", "3.5", "100"], ["1", "2", "4.0", "200"], ["x", "2", "4.0", "200"],
             ["1", "3", "9.5", "5"], ["7", "7"], ["2", "2", "1.0", "50", "more"], ["3", "2", "0.5", "60"]]
    with open(tmp_path / "log.csv", "w", newline="") as out:
        csv.writer(out, quoting=csv.QUOTE_ALL).writerows(lines)
    saved = {}
    keep = lambda df, name: saved.setdefault(name, tables.save_table(df, name))
    monkeypatch.setattr(ratings, "save_table", keep)
    clean = ratings.ingest_rating_csv(spark, str(tmp_path / "log.csv"))
    assert sorted((r[0], r[1], r[2]) for r in clean.collect()) == [(1, 2, 4.0), (3, 2, 0.5)]
    bad = saved["ratings_csv_quarantine"].collect()
    assert sorted(r["reason"] for r in bad) == ["out_of_range", *["unreadable_line"] * 3]
    assert '"x","2","4.0","200"' in {r["line"] for r in bad}
