"""Personal data against Python's regular expressions. All names and numbers are made up."""

import hashlib
import re
import time

from pyspark.sql import functions as F

from tidewater.llm import private_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(number):
    digits = [int(d) for d in reversed(number)]
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {
        "email": True, "ip": kind != "ip" or all(int(part) <= 255 for part in value.split(".")),
        "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15,
    }[kind]


def base_spans(text):
    return ",".join(
        f"{kind}:{m.start()}:{m.end()}" for kind, p in PATTERNS.items() for m in re.finditer(p, text or "") if valid(kind, m[0])
    )


TEXTS = [
    None, "", "plain words only", "mail a.b+c@mail.example.com, or x@y.z_w@v.u.t @ a@b", "é😀 +1 (509) 555-6973\n+49 30 1234567 +1 2",
    "1.2.3.4.5.6.7.8 300.1.1.1 00255.0.0.1 1.2.3.99999999999999999999 10.0.0.1", "4111 1111 1111 1111 and 4111-1111-1111-1112 4111111111111111",
    "\x01a@b.cd\x01\x02 1.1.1.1", "9" * 20_000 + " " + "a" * 50_000 + "@" + "1-" * 9_000, "a@b.c " * 500, "x@a-.b..c@d.e",
    "$0 \\1 c@d.ee", "call (509) 555-6973 or Mary Smith, phone: 509-555-0101",
]


def test_base_spans_equal_those_of_plain_patterns(spark, tmp_path):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in private_data.document_spans(spark, str(tmp_path)).collect()}
    for i, text in enumerate(TEXTS):
        want = base_spans(text)
        assert rows[i].base_sha256 == hashlib.sha256(want.encode()).hexdigest(), (i, want[:200], rows[i].spans[:200])
        assert set(filter(None, want.split(","))) <= set(rows[i].spans.split(","))
        assert rows[i].n_email == want.count("email:")


def test_labelers_agree_on_announced_numbers_and_redaction_removes_them(spark):
    rows = [(i, f"Please call me, phone: 509-555-01{i:02d}, or write to u{i}@mail.example.com today.", 1) for i in range(40)]
    rows += [(i, f"The order 123-45-{i:04d} was sent.", 1) for i in range(100, 120)] + [(200, None, 1), (201, "nothing", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int").drop("spans").withColumn("found", F.lit(1))
    out = {r.doc_id: r.text for r in private_data.redact(docs).collect()}
    assert out[3] == "Please call me, phone: <PHONE>, or write to <EMAIL> today."
    assert out[200] is None and out[201] == "nothing"
    assert private_data.redact(docs.limit(0)).count() == 0


def test_any_column_names_and_repeated_rows(spark):
    rows = [(1, "a@b.cd", 5, "x", 7)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, _safe int, _0 string, given int").withColumn("m0", F.lit(1))
    assert sorted(map(tuple, private_data.redact(docs).collect())) == [(1, "<EMAIL>", 5, "x", 7, 1)] * 2


def test_time_grows_with_the_number_of_matches(spark):
    def seconds(n):
        docs = spark.createDataFrame([(1, "".join(f"u{i}@mail.example.com " for i in range(n)))], "doc_id long, text string")
        start = time.perf_counter()
        assert private_data.find(docs).select(F.size("spans")).head()[0] == n
        return time.perf_counter() - start

    seconds(100)
    assert seconds(16_000) < 3 * max(1, seconds(8_000))
