"""WARC archives without repeated payloads.

Records are grouped by payload digest. One record of each group stays a response;
the others become revisit records, which name that response instead of repeating
its payload. Archives are written by Spark's text writer, with the separator that
WARC puts after each record as line separator: they are gzip-compressed WARC 1.1
files whose names Spark chooses. ``read_archives`` reads them, or others, back.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.tables import read_table, run_path

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
END_OF_RECORD = "\r\n\r\n"
RECORDS_PER_FILE = 5000
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: Column) -> Column:
    """Upper-case base32 of the payload's SHA-1."""
    def letters(at: Column) -> Column:  # 5 hexadecimal digits are 20 bits, or 4 letters
        bits = F.conv(F.substr(F.sha1(payload), at * 5 + 1, F.lit(5)), 16, 10).cast("int")
        return F.concat(*[F.substr(F.lit(BASE32), F.shiftright(bits, s).bitwiseAND(31) + 1, F.lit(1)) for s in (15, 10, 5, 0)])

    return F.concat(*[letters(F.lit(k)) for k in range(8)])


def resolve_revisits(headers: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Adds ``refers_to`` to ``headers(page_id, payload_digest, payload_bytes, ...)``.

    Of records with equal payloads of at least ``min_bytes`` bytes, the one with
    the largest page_id is the original (null); the others refer to it, those
    without a page_id too. Where no record of the payload has a page_id, all are
    originals. Only digests are shuffled, and the originals are combined before that.
    """
    large = F.col("payload_bytes") >= min_bytes
    originals = headers.where(large).groupBy("payload_digest").agg(F.max("page_id").alias("original"))
    joined = headers.join(originals, "payload_digest", "left")
    return joined.withColumn("refers_to", F.when(large & ~F.col("page_id").eqNullSafe(F.col("original")), F.col("original"))).drop("original")


def _record_id(page_id: Column, captured_at: str) -> Column:
    """An id from page, payload and time of capture: a page that is archived again gets another one."""
    digits = F.md5(F.concat_ws(" ", page_id.cast("string"), F.col("payload_digest"), F.lit(captured_at)))
    parts = [F.substr(digits, F.lit(a), F.lit(n)) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def warc_record(captured_at: str) -> Column:
    """The text of one record, from ``page_id, url, html, payload_digest, payload_bytes, refers_to``."""
    is_revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("payload_bytes").cast("string"), F.lit("\r\n\r\n"))
    block = F.when(is_revisit, http).otherwise(F.concat(http, F.coalesce("html", F.lit(""))))
    fields = [
        ("WARC-Type", F.when(is_revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", _record_id(F.col("page_id"), captured_at)),
        ("WARC-Date", F.lit(captured_at)),
        ("WARC-Target-URI", F.regexp_replace("url", r"[\s\x00-\x1F]+", "%20")),
        ("X-Page-ID", F.col("page_id").cast("string")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        ("WARC-Profile", F.when(is_revisit, SAME_PAYLOAD)),
        ("WARC-Refers-To", F.when(is_revisit, _record_id(F.col("refers_to"), captured_at))),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length(block).cast("string")),
    ]
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields]  # a null value drops its line
    return F.concat(F.lit("WARC/1.1\r\n"), F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"), block)


def write_archives(pages: DataFrame, path: str, captured_at: str, min_bytes: int = 0) -> None:
    """Writes ``pages(page_id, url, html)`` to new archives under ``path``, each payload once.

    A null html is an empty payload. Every row gives one record, also without a
    page_id or with a repeated one; rows that repeat an original are stored in
    full again, under the same record id.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", "html", payload_digest(payload.cast("binary")).alias("payload_digest"),
                         F.octet_length(payload).cast("long").alias("payload_bytes"))
    headers = resolve_revisits(pages.select("page_id", "payload_digest", "payload_bytes"), min_bytes)
    headers = headers.select(F.col("page_id").alias("header_page"), F.col("payload_digest").alias("header_digest"), "refers_to").distinct()
    own = F.col("page_id").eqNullSafe(F.col("header_page")) & (F.col("payload_digest") == F.col("header_digest"))
    records = pages.join(headers, own).select(warc_record(captured_at).alias("value"))
    (records.write.option("lineSep", END_OF_RECORD).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def parse_archive(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and payload of each record; HTTP headers are not part of the payload."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue  # the blank lines after a record
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8").partition(":")
            fields[name.strip().lower()] = value.strip()
        block = stream.read(int(fields["content-length"]))
        http = fields.get("content-type", "").startswith("application/http")
        yield fields, block.partition(b"\r\n\r\n")[2] if http else block


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``page_id, record_id, record_type, target_uri, payload_digest, refers_to_record, payload`` of all records under ``path``."""
    names = ("x-page-id", "warc-record-id", "warc-type", "warc-target-uri", "warc-payload-digest", "warc-refers-to")
    columns = ("page_id", "record_id", "record_type", "target_uri", "payload_digest", "refers_to_record")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows: list[tuple] = []
                with gzip.open(io.BytesIO(content.as_buffer())) as stream:
                    for fields, payload in parse_archive(stream):
                        rows.append((*(fields.get(n) for n in names), payload))
                        if len(rows) == 500:
                            yield batch_of(rows)
                            rows = []
                yield batch_of(rows)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        values = list(zip(*rows)) or [()] * 7
        return pa.RecordBatch.from_arrays([*(pa.array(v, pa.string()) for v in values[:6]), pa.array(values[6], pa.binary())],
                                          [*columns, "payload"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return (files.mapInArrow(read, ", ".join(f"{c} string" for c in columns) + ", payload binary")
            .withColumn("page_id", F.col("page_id").cast("long"))
            .withColumn("payload_digest", F.regexp_replace("payload_digest", "^sha1:", "")))


def archived_pages(records: DataFrame) -> DataFrame:
    """Per record of ``read_archives``: its full payload's size and digest; revisits take them from their original."""
    seen = records.select("page_id", "record_id", "record_type", "refers_to_record", "payload_digest",
                          F.octet_length("payload").cast("long").alias("own_bytes"))
    originals = seen.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to_record"), F.col("page_id").alias("refers_to"), F.col("own_bytes").alias("bytes")).dropDuplicates(["refers_to_record"])
    return seen.join(originals, "refers_to_record", "left").select(
        "page_id", F.coalesce("bytes", "own_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all pages to WARC archives, each payload once, and reports what the archives hold."""
    path = run_path(spark, "warc")
    write_archives(read_table(spark, tables_dir, "pages"), path, captured_at="2026-11-01T00:00:00Z")
    return archived_pages(read_archives(spark, path))
