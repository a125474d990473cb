"""WARC archives: written by Spark's text writer, read in splits with verified record bounds.

A record says how long it is, so the place of the next one follows from it. A reader that starts
in the middle of a file can only look for the words that open a record, and a payload may hold
them too. Each task therefore lists every candidate of its split with the offset where its record
would end. Candidates that a chain from the start of the file reaches are records; the rest lies
inside payloads. Chains are followed within a split at once, and from split to split by pointer
jumping, which needs as many steps as the logarithm of the number of splits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.texts import small_side, stored, table
from tidewater.session import work_dir

MAGIC = "WARC/1."
RECORD_END = "\r\n\r\n"
BASE32_HEX = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(value) -> Column:
    """SHA-1 of a binary column in upper-case base32: 20 bits at a time from its hex digits."""
    digits = F.sha1(value)
    parts = [F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), BASE32_HEX, BASE32)


def header_text(column) -> Column:
    """A value for a header line: no control characters, and null as empty."""
    return F.coalesce(F.regexp_replace(column.cast("string"), r"[\x00-\x1f\x7f]", " "), F.lit(""))


def write_archives(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
    date: str = "1970-01-01T00:00:00Z", min_revisit_bytes: int = 0,
) -> None:
    """Writes one record per row as WARC files in the new folder ``path``.

    Of rows with equal payloads of ``min_revisit_bytes`` or more, that with the largest id is a
    response, also if several rows carry this id; the others are revisits, which name it and
    don't repeat the payload. A null payload counts as empty, a null URL is written as empty, and
    a null id as an empty one, which reads back as null. An empty table gives an empty archive.
    """
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit(""))
    rows = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload")
    ).withColumn("digest", base32_sha1(F.encode("payload", "UTF-8"))).withColumn("size", F.octet_length("payload"))
    # Only payloads that occur more than once need a look-up. While these are few, the pages
    # themselves aren't shuffled.
    again = stored(
        pages.select(F.col(id_col).alias("id"), F.encode(payload, "UTF-8").alias("payload"))
        .where(F.octet_length("payload") >= min_revisit_bytes)
        .select("id", base32_sha1(F.col("payload")).alias("digest"))
        .groupBy("digest")
        .agg(F.max("id").alias("first_id"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", "first_id"),
        "repeated-payloads",
    )
    revisit = F.col("first_id").isNotNull() & ~F.col("id").eqNullSafe(F.col("first_id"))
    name = lambda column: F.concat(F.lit("<urn:page:"), header_text(column), F.lit(">"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("size").cast("string"), F.lit("\r\n\r\n"),
    )
    record = F.concat(
        F.lit(f"{MAGIC}1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), name(F.col("id")),
        F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), header_text(F.col("url")),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(revisit, F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            F.lit("\r\nWARC-Refers-To: "), name(F.col("first_id")),
        )).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length("block").cast("string"), F.lit("\r\n\r\n"), F.col("block"),
    )
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("payload")))
    joined = rows.join(small_side(again), "digest", "left").withColumn("block", block)
    joined.select(record.alias("value")).write.option("lineSep", RECORD_END).text(path)


def headers(block: bytes) -> tuple[dict[bytes, bytes], int]:
    """Header fields by lower-case name, and where the block behind them starts (-1: nowhere)."""
    end = block.find(b"\r\n\r\n")
    lines = block[: max(end, 0)].split(b"\r\n")[1:]
    fields = (line.partition(b":") for line in lines)
    return {key.strip().lower(): value.strip() for key, _, value in fields}, end + 4 if end >= 0 else -1


def record_length(piece: bytes) -> int | None:
    """Bytes from the record's opening word to the next record, if ``piece`` has a whole header.

    ``piece`` is what follows the opening word.
    """
    fields, start = headers(piece)
    size = fields.get(b"content-length", b"")
    return len(MAGIC) + start + int(size) + len(RECORD_END) if start >= 0 and size.isdigit() else None


def pieces(spark: SparkSession, path: str) -> DataFrame:
    """What lies between opening words, with the file and the split that it was found in."""
    return (
        spark.read.option("lineSep", MAGIC).text(path)
        .select(F.col("value").cast("binary").alias("piece"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"))
    )


def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, int, bytes]]:
    """File, split, place within the split and content of every piece, in the file's order.

    The place is that of the opening word, counted from the first one that belongs to the split.
    """
    here, at = None, 0
    for batch in batches:
        for piece, file, split in zip(*(column.to_pylist() for column in batch.columns)):
            if here != (file, split):
                here, at = (file, split), 0
                if split == 0:
                    at = -len(MAGIC)  # what precedes the first opening word
            yield file, split, at, piece
            at += len(MAGIC) + len(piece)


def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each candidate its place and where the chain from it leaves the split.

    One more row per split, with a null place, has the split's length.
    """
    def flushed(file: str, split: int, found: list[tuple[int, int | None]], length: int) -> pa.RecordBatch:
        leaves: dict[int, int | None] = {}
        for at, after in reversed(found):
            leaves[at] = leaves.get(after, after) if after is not None and after < length else after
            if after is not None and after < length and after not in leaves:
                leaves[at] = None  # no record starts where this one would end
        at = [None, *leaves]
        return pa.RecordBatch.from_arrays(
            [pa.array([file] * len(at)), pa.array([split] * len(at), pa.int64()), pa.array(at, pa.int64()), pa.array([length, *leaves.values()], pa.int64())],
            ["file", "split", "at", "leaves"],
        )

    here, found, length = None, [], 0
    for file, split, at, piece in placed(batches):
        if here != (file, split):
            if here:
                yield flushed(*here, found, length)
            here, found = (file, split), []
        if at >= 0:
            size = record_length(piece)
            found.append((at, None if size is None else at + size))
        length = at + len(MAGIC) + len(piece)
    if here:
        yield flushed(*here, found, length)


def split_bounds(spark: SparkSession, path: str) -> DataFrame:
    """One row per split: its offset, where its first record is, and where an earlier one ends.

    ``base`` is the file's offset that places in the split count from, ``entry`` the place of the
    first record (null: the split lies within one record), and ``ends`` the file's offset where
    the record ends that covers the start of the split. ``size`` is the file's length.
    """
    found = stored(
        pieces(spark, path).mapInArrow(candidates, "file string, split long, at long, leaves long"), "warc-candidates"
    )
    in_file = Window.partitionBy("file").orderBy("split")
    splits = found.where("at is null").select(
        "file", "split", (F.sum("leaves").over(in_file) - F.col("leaves")).alias("base"),
        F.sum("leaves").over(Window.partitionBy("file")).alias("size"),
    )
    links = found.where("at is not null").join(splits, ["file", "split"]).select(
        "file", "split", (F.col("base") + F.col("at")).alias("start"), (F.col("base") + F.col("leaves")).alias("next")
    )
    # Only what some chain enters, or what starts a file, can be a split's first record.
    entered = links.select("file", F.col("next").alias("start")).distinct()
    links = links.join(entered, ["file", "start"], "left_semi").unionByName(links.where("start = 0")).distinct()
    links = stored(links.withColumn("reached", F.col("start") == 0), "warc-links")
    while not links.where("next is not null").isEmpty():
        # Reached records pass this on to where their pointer leads; then all pointers double.
        ahead = links.select("file", F.col("start").alias("next"), F.col("next").alias("further"))
        hit = links.where("reached").select("file", F.col("next").alias("start"), F.lit(True).alias("hit")).distinct()
        links = stored(
            links.join(ahead, ["file", "next"], "left").join(hit, ["file", "start"], "left").select(
                "file", "split", "start", F.col("further").alias("next"),
                (F.col("reached") | F.coalesce("hit", F.lit(False))).alias("reached"),
            ),
            "warc-links",
        )
    first = links.where("reached").groupBy("file", "split").agg(F.min("start").alias("first"))
    later = in_file.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return splits.join(first, ["file", "split"], "left").select(
        "file", "split", "base", "size", (F.col("first") - F.col("base")).alias("entry"),
        F.coalesce(F.min("first").over(later), F.col("size")).alias("ends"),
    )


RECORD = (
    "record_type string, record_id string, target_uri string, refers_to string, payload_digest string, "
    "http_length long, payload binary"
)
FIELDS = (b"warc-type", b"warc-record-id", b"warc-target-uri", b"warc-refers-to", b"warc-payload-digest")


def parsed(records: list[bytes]) -> pa.RecordBatch:
    """The columns of whole records, each without its opening word."""
    rows = []
    for record in records:
        fields, start = headers(record)
        body = record[start : start + int(fields[b"content-length"])]
        http, payload = {}, body
        if fields.get(b"content-type", b"").startswith(b"application/http"):
            http, start = headers(body)
            payload = body[start:]
        length = http.get(b"content-length", b"")
        rows.append((
            *(fields[name].decode(errors="replace") if name in fields else None for name in FIELDS),
            int(length) if length.isdigit() else None,
            None if fields.get(b"warc-type") == b"revisit" else payload,
        ))
    kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]
    names = [field.split()[0] for field in RECORD.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the uncompressed or gzip-compressed WARC files in ``path``.

    Columns: record_type, record_id, target_uri, refers_to, payload_digest (as the header has
    it), http_length (the payload's length by its HTTP header), and the payload itself, null for
    revisits. Bytes that no chain of records from the start of a file reaches are left out. An
    empty folder of archives gives no rows.
    """
    # One row per split. The driver plans with its own list of all splits, which is no shorter.
    bounds = spark.sparkContext.broadcast(
        {(row.file, row.split): row for row in split_bounds(spark, path).toLocalIterator()}
    )

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, int, bytes, bool]]:
        """File, end and place of each record or part of one; the last says if it is whole."""
        here, bound, end, start, parts = None, None, 0, 0, []
        for file, split, at, piece in chain(placed(batches), [(None, 0, 0, b"")]):
            if here != (file, split) or at + bound.base == end:
                if parts:
                    whole = start >= 0 and sum(map(len, parts)) + start + bound.base >= end
                    yield here[0], end, start + bound.base, b"".join(parts), whole
                parts = []
                if file is None:
                    return
                if here != (file, split):
                    here, bound = (file, split), bounds.value[file, split]
                    end, start = bound.ends, -1  # what an earlier split's record has here
                if bound.entry is not None and at >= bound.entry and at + bound.base == end:
                    start, size = at, record_length(piece)
                    end = bound.size if size is None else min(bound.base + at + size, bound.size)
            if at >= 0:
                parts.append(MAGIC.encode() + piece)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, size = [], 0
        for *_, record, complete in grouped(batches):
            if complete and record_length(record[len(MAGIC) :]):
                records.append(record[len(MAGIC) :])
                size += len(record)
                if size > 16_000_000:
                    yield parsed(records)
                    records, size = [], 0
        yield parsed(records)

    def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, end, at, part, complete in grouped(batches):
            if not complete:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file]), pa.array([end], pa.int64()), pa.array([at], pa.int64()), pa.array([part], pa.binary())],
                    ["file", "end", "at", "part"],
                )

    def rejoined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = [b"".join(part["part"] for part in parts)[len(MAGIC) :] for parts in batch.column(0).to_pylist()]
            yield parsed([record for record in records if record_length(record)])

    cut = (
        pieces(spark, path).mapInArrow(fragments, "file string, end long, at long, part binary")
        .groupBy("file", "end").agg(F.sort_array(F.collect_list(F.struct("at", "part"))).alias("parts")).select("parts")
    )
    return pieces(spark, path).mapInArrow(whole, RECORD).unionByName(cut.mapInArrow(rejoined, RECORD))


def page_records(records: DataFrame) -> DataFrame:
    """Per record of a page: its id, payload size and digest, type, and the page it refers to.

    Size and digest of a response come from the payload as read; a revisit has them in its
    headers.
    """
    page = lambda name: F.regexp_extract(name, "^<urn:page:(-?[0-9]+)>$", 1)
    number = lambda name: F.when(page(name) != "", page(name)).cast("long")
    return records.select(
        number("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), "http_length").alias("payload_bytes"),
        F.coalesce(base32_sha1(F.col("payload")), F.regexp_replace("payload_digest", "^sha1:", "")).alias("payload_digest"),
        "record_type",
        number("refers_to").alias("refers_to"),
    )


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archives the whole ``pages`` table, reads the archives back and lists their records."""
    path = work_dir(spark, "warc")
    write_archives(table(spark, base_dir, "pages"), path)
    return page_records(read_archives(spark, path))
