"""Removes long passages that an earlier document already has, found by difference-cover anchors.

A passage counts when it is ``window`` words long. Hashing every window of a corpus would shuffle a
row per word. Instead, shorter runs of words, the anchors, are hashed only at places whose number
modulo ``PERIOD`` lies in ``COVER``. Every remainder is a difference of two members of ``COVER``, so
two equal windows, wherever they start, hold an equal anchor at the same distance from their starts.

Anchors that only one document has end there. Around the others, all windows are hashed and compared
whole, but for texts that are copies of another from end to end, which need no windows.
Equal hashes meet by sorting in ranges of (hash, document), so that a passage which a third of the
documents share is spread over many tasks; no pairs of documents are made.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.texts import map_batches, mix, runs, stored, table, utf8_values, word_hashes

# A perfect difference set: each remainder modulo 31 but 0 is the difference of exactly one pair.
PERIOD = 31
COVER = (1, 5, 11, 24, 25, 27)

WINDOW = 50

# Stands for all windows of a text, where a smaller document has the whole text.
WHOLE = -1

# Stands for a null id, so that such documents come last.
NO_ID = 2**63 - 1

ROW = "doc_id long, version int"


def anchors(docs: DataFrame, window: int) -> DataFrame:
    """The hashed anchors of every text that is long enough, with their places."""
    size = window - PERIOD + 1

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys, places, counts = [], [], []
        for words in word_hashes(utf8_values(batch, 2), fold_case=False):
            at = np.arange(len(words) - size + 1 if len(words) >= window else 0)
            at = at[np.isin(at % PERIOD, COVER)]
            keys.append(runs(words, size)[at] if len(at) else np.empty(0, np.uint64))
            places.append(at)
            counts.append(len(at))
        row = np.repeat(np.arange(batch.num_rows), counts)
        return pa.RecordBatch.from_arrays(
            [pa.array(joined(keys, np.uint64).view(np.int64)), batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)), pa.array(joined(places, np.int64).astype(np.int32))],
            ["key", "doc_id", "version", "place"],
        )

    return map_batches(docs.select("doc_id", "version", "text"), find, f"key long, {ROW}, place int")


def joined(parts: list[np.ndarray], kind: type) -> np.ndarray:
    return np.concatenate(parts) if parts else np.empty(0, kind)


def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by key and document those whose key several documents have, without the key.

    What touches the edge of a batch stays as well, as it may go on in another.
    """
    for batch in batches:
        if batch.num_rows:
            key, doc = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(key)) + 1, [len(key)]])
            stays = doc[cuts[:-1]] != doc[cuts[1:] - 1]
            stays[[0, -1]] = True
            yield batch.filter(pa.array(np.repeat(stays, np.diff(cuts)))).select([1, 2, 3])


def windows(docs: DataFrame, window: int) -> DataFrame:
    """Hashes of all whole windows that hold one of the anchors at ``places``."""

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys, checks, starts, counts = [], [], [], []
        for words, places in zip(word_hashes(utf8_values(batch, 2), fold_case=False), batch.column(3)):
            n = max(0, len(words) - window + 1)
            marks = np.zeros(len(words) + PERIOD + 1, np.int64)
            at = places.values.to_numpy()
            marks[at[at < len(words)] + 1] = 1
            seen = np.cumsum(marks)
            start = np.flatnonzero(seen[PERIOD : PERIOD + n] > seen[:n])
            keys.append(runs(words, window)[start] if n else np.empty(0, np.uint64))
            checks.append(runs(mix(words), window)[start] if n else np.empty(0, np.uint64))
            starts.append(start)
            counts.append(len(start))
        row = pa.array(np.repeat(np.arange(batch.num_rows), counts))
        return pa.RecordBatch.from_arrays(
            [
                pa.array(joined(keys, np.uint64).view(np.int64)),
                pa.array((joined(checks, np.uint64) >> np.uint64(33)).astype(np.int32)),
                batch.column(0).take(row), batch.column(1).take(row),
                pa.array(joined(starts, np.int64).astype(np.int32)),
            ],
            ["key", "check", "doc_id", "version", "start"],
        )

    return map_batches(docs.select("doc_id", "version", "text", "places"), find, f"key long, check int, {ROW}, start int")


def held_before(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by key, check and document those whose window a smaller document has.

    The first window of a partition may have begun in the one before. Where that could decide, its
    rows come out with their key and check. One more row without a start tells the partition's last
    window and the smallest document that has it.
    """
    names = ["doc_id", "version", "start", "key", "check"]
    first = last = None  # the key and check of the partition's first and of the latest window
    least = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        key, check, doc = (batch.column(i).to_numpy() for i in range(3))
        begins = np.concatenate([[(key[0], check[0]) != last], (key[1:] != key[:-1]) | (check[1:] != check[:-1])])
        holder = np.concatenate([[least], doc[begins]])[np.cumsum(begins)]
        first = first or (key[0], check[0])
        before = holder < doc
        unsure = ~before & (key == first[0]) & (check == first[1])
        stays = pa.array(before | unsure)
        kept = batch.filter(stays)
        settled = pa.array(before[before | unsure])
        hidden = lambda column: pa.compute.if_else(settled, pa.scalar(None, column.type), column)
        yield pa.RecordBatch.from_arrays([kept.column(2), kept.column(3), kept.column(4), hidden(kept.column(0)), hidden(kept.column(1))], names)
        last, least = (key[-1], check[-1]), holder[-1]
    if last is not None:
        types = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32()]
        yield pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip((least, None, None, *last), types)], names)


def starts_held_before(found: DataFrame) -> DataFrame:
    """The starts of windows that begin in a smaller document too."""
    marked = stored(
        found.repartitionByRange("key", "check", "doc_id").sortWithinPartitions("key", "check", "doc_id")
        .mapInArrow(held_before, f"{ROW}, start int, key long, check int"),
        "repeated-windows",
    )
    # One row per partition, so it is small enough to be sent to every executor.
    edges = marked.where("start is null").groupBy("key", "check").agg(F.min("doc_id").alias("least"))
    unsure = marked.where("start is not null and key is not null").join(F.broadcast(edges), ["key", "check"])
    return marked.where("key is null").select("doc_id", "version", "start").union(unsure.where("least < doc_id").select("doc_id", "version", "start"))


def cut(window: int) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    """Leaves out the words of the windows that begin at a row's ``starts``."""

    def shorten(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, removed, texts = [], [], []
        for text, starts in zip(utf8_values(batch, 1), batch.column(2)):
            words = (text or b"").split()
            change = np.zeros(len(words) + 1, np.int64)
            if starts.is_valid and len(words) >= window:
                at = np.unique(starts.values.to_numpy())
                at = np.arange(len(words) - window + 1) if at[0] == WHOLE else at
                change[at] += 1
                change[at + window] -= 1
            gone = np.cumsum(change)[:-1] > 0
            counts.append(len(words))
            removed.append(int(gone.sum()))
            texts.append(b" ".join([word for word, out in zip(words, gone.tolist()) if not out] if removed[-1] else words))
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "n_removed", "text"],
        )

    return shorten


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Texts without the passages of ``window`` words or more that a smaller ``doc_id`` has too.

    A word goes if it is in a run of ``window`` words, compared as written, that also begins in a
    document with a smaller id; runs are judged on the given texts. Returns one row per row of
    ``docs``: doc_id, n_words, n_removed and text, the words left, joined by one space. ``window``
    must be at least ``PERIOD``. A null text is empty. Documents with a null id come after all others.
    Rows with equal ids take nothing from each other. Other columns are left out.
    """
    if window < PERIOD:
        raise ValueError(f"a window needs at least {PERIOD} words")
    docs = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.hash("text").alias("version"), "text"
    )
    row = ["doc_id", "version"]
    whole = docs.select(F.xxhash64("text").alias("key"), F.col("version").alias("check"), *row, F.lit(WHOLE).alias("start"))
    copies = starts_held_before(whole)
    places = anchors(docs, window).repartitionByRange("key", *row).sortWithinPartitions("key", *row).mapInArrow(repeated, f"{ROW}, place int")
    places = places.groupBy(*row).agg(F.collect_list("place").alias("places")).join(copies, row, "left_anti")
    starts = starts_held_before(windows(docs.join(stored(places, "shared-anchors"), row), window)).union(copies)
    starts = starts.groupBy(*row).agg(F.collect_list("start").alias("starts"))
    kept = map_batches(
        docs.join(starts, row, "left").select("doc_id", "text", "starts"), cut(window), "doc_id long, n_words long, n_removed long, text string"
    )
    return kept.withColumn("doc_id", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")))


def distinct_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of the whole ``documents`` table without passages that repeat earlier ones."""
    kept = without_repeats(table(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
