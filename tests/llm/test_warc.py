"""Archives: exact round trips, revisits, and payloads that look like records."""

import base64
import hashlib

import pytest

from tidewater.llm import warc


def expected(rows):
    """Brute-force record list of (page_id, url, html) rows."""
    groups = {}
    for page_id, _, html in rows:
        groups.setdefault(html or "", []).append(page_id)
    out = []
    for page_id, _, html in rows:
        body = (html or "").encode()
        first = max(groups[html or ""])
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        revisit = page_id != first
        out.append((page_id, len(body), digest, "revisit" if revisit else "response", first if revisit else None))
    return sorted(out)


FAKE = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nabcde\r\n\r\n"
ROWS = [
    (1, "http://a.example/", "<p>one</p>"), (2, None, None), (3, "x\r\nContent-Length: 9", ""),
    (4, "http://b.example/", "<p>one</p>"), (5, "u", FAKE * 3), (6, "u", "é\r\n\r\nWARC/1." + "ü" * 500),
    (7, "u", "WARC/1."), (8, "u", "long " * 5000 + FAKE), (9, "u", FAKE * 80), (10, "u", "end\r\n\r\n"),
]


@pytest.mark.parametrize("split_bytes", ["128m", "3000", "1200"])
def test_round_trip_with_records_inside_payloads(spark, tmp_path, split_bytes):
    path = str(tmp_path / "archive")
    pages = spark.createDataFrame(ROWS, "page_id long, url string, html string").coalesce(1)
    warc.write_archives(pages, path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        records = warc.read_archives(spark, path)
        assert sorted(map(tuple, warc.page_records(records).collect())) == expected(ROWS)
        payloads = {r.record_id: bytes(r.payload) for r in records.collect() if r.payload is not None}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert payloads["<urn:page:9>"] == (FAKE * 80).encode()


def test_empty_table_and_repeated_rows(spark, tmp_path):
    schema = "page_id long, url string, html string, file string, size int"
    empty = spark.createDataFrame([], schema)
    warc.write_archives(empty, str(tmp_path / "empty"))
    assert warc.read_archives(spark, str(tmp_path / "empty")).count() == 0
    rows = [(1, "u", "same", "x", 1)] * 2 + [(None, "u", "other", None, None)]
    warc.write_archives(spark.createDataFrame(rows, schema), str(tmp_path / "twice"))
    records = warc.page_records(warc.read_archives(spark, str(tmp_path / "twice"))).collect()
    assert sorted((r.page_id or 0, r.record_type) for r in records) == [(0, "response"), (1, "response"), (1, "response")]
