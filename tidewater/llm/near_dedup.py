"""Near-duplicate documents by MinHash with tensored banding, confirmed on full shingle sets.

Table keys are pairs of a key from one small collection and a key from another. ``keys`` keys in
each collection give ``keys`` squared tables, so that a document needs only a root of the hashes
that independent tables would take (Andoni and Indyk's tensoring). Documents that share a table key,
directly or through others, form a cloud. Inside a cloud every pair of different sets is compared
exactly, in blocks of bounded size, so that links don't depend on the hashes any further.

Documents with equal sets are one class from the start: thousands of copies cost one comparison.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import components
from tidewater.llm.texts import map_batches, mix, shingle_set, stored, table, utf8_values, word_hashes

# Table keys of each of the two collections, and minhashes in each key. With a likeness of 0.8, a
# pair shares one of the 64 tables with probability 0.99, at 0.85 with 0.999.
KEYS = 8
HASHES = 3

# Shingles that one side of a block holds: 8 MB of hashes.
BLOCK_SHINGLES = 1_000_000

SEEDS = np.random.default_rng(5).integers(1, 2**63, 2 * KEYS * HASHES, dtype=np.uint64) | np.uint64(1)


def half_keys(shingles: np.ndarray) -> np.ndarray:
    """The keys of both collections, from the smallest of each hash over the shingles."""
    least = np.array([np.min(shingles * seed) for seed in SEEDS], np.uint64).reshape(-1, HASHES)
    key = np.arange(len(least), dtype=np.uint64)
    for column in least.T:
        key = mix(key + column)
    return key


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """Per document: doc_id, n_shingles, set_key (equal for equal sets) and the half keys."""

    def sketch(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, set_keys, keys = [], [], []
        for hashes in word_hashes(utf8_values(batch)):
            shingles = shingle_set(hashes, words)
            counts.append(len(shingles))
            # Two sums over all members, each after another mixing, stand for the whole set.
            sums = [int(np.sum(mix(shingles ^ salt), dtype=np.uint64)) for salt in SEEDS[:2]]
            set_keys.append(b"%016x%016x" % tuple(sums) if len(shingles) else None)
            keys.append(half_keys(shingles).view(np.int64) if len(shingles) else None)
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(counts, pa.int64()), pa.array(set_keys, pa.binary()).cast(pa.string()), pa.array(keys, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "set_key", "keys"],
        )

    return map_batches(docs, sketch, "doc_id long, n_shingles long, set_key string, keys array<long>")


def sharing(sets: DataFrame, first: int) -> DataFrame:
    """Those of ``sets`` that share a key of one collection with another set."""
    keys = sets.select("doc_id", F.posexplode(F.slice("keys", first + 1, KEYS)).alias("i", "key"))
    shared = keys.groupBy("i", "key").count().where("count > 1").select("i", "key")
    return sets.join(keys.join(shared, ["i", "key"], "left_semi").select("doc_id").distinct(), "doc_id", "left_semi")


def clouds(sets: DataFrame) -> DataFrame:
    """Groups of sets that table keys connect, as ``node`` and ``component``."""
    near = stored(sharing(sharing(sets, 0), KEYS).select("doc_id", "keys"), "near-sets")
    one = F.posexplode(F.slice("keys", 1, KEYS)).alias("i", "key")
    other = F.posexplode(F.slice("keys", KEYS + 1, KEYS)).alias("j", "other")
    tables = near.select("doc_id", "keys", one).select("doc_id", "i", "key", other)
    tables = tables.select("doc_id", F.xxhash64("i", "key", "j", "other").alias("key"))
    first = tables.groupBy("key").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    return components(tables.join(first, "key").select(F.col("doc_id").alias("a"), "b"))


def linked(ids: np.ndarray, sides: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all similar sets of a block; pairs of one side only if it's alone."""
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    mark = np.zeros(codes.max() + 1, np.int32)
    alone = (sides == sides[0]).all()
    group = np.arange(len(ids))
    links = []
    for i in range(len(ids) - 1):
        rest = slice(i + 1, len(ids))
        open_ = group[rest] != group[i]
        open_ &= 100 * np.minimum(sizes[rest], sizes[i]) >= percent * np.maximum(sizes[rest], sizes[i])
        if not alone:
            open_ &= sides[rest] != sides[i]
        if not open_.any():
            continue
        own = codes[starts[i] : starts[i] + sizes[i]]
        mark[own] = 1
        both = np.add.reduceat(mark[codes[starts[i + 1] :]], starts[rest] - starts[i + 1])
        mark[own] = 0
        for j in np.flatnonzero(open_ & (100 * both >= percent * (sizes[rest] + sizes[i] - both))) + i + 1:
            if group[j] != group[i]:
                links.append((int(ids[i]), int(ids[j])))
                group[group == group[j]] = group[i]
    return links


def links_within(members: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """Compares the full sets inside each cloud and returns links ``a``, ``b`` that connect them.

    ``members`` has doc_id, n_shingles and cloud; ``sets_of`` gives the doc_id and shingles (64-bit
    hashes, as binary) of the documents that it is handed. A large cloud is dealt out by hash into blocks,
    and each pair of blocks is compared by itself.
    """
    totals = members.groupBy("cloud").agg(F.sum("n_shingles").alias("total"))
    blocks = F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int")
    placed = members.join(totals, "cloud").select(
        "doc_id", "cloud", blocks.alias("blocks"), F.pmod(F.xxhash64("doc_id"), blocks).cast("int").alias("side")
    )

    pair = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = placed.select("doc_id", "cloud", "side", pair.alias("other")).select(
        "doc_id", "cloud", F.least("side", "other").alias("one"), F.greatest("side", "other").alias("two"), "side"
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for _, group in groupby(rows, key=lambda row: row[:3]):
            *_, sides, ids, shingles = zip(*group)
            if len(ids) > 1:
                found = linked(np.array(ids), np.array(sides), [np.frombuffer(s, np.uint64) for s in shingles], percent)
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*found)], ["a", "b"])

    return (
        rows.join(sets_of(placed.select("doc_id")), "doc_id")
        .repartition("cloud", "one", "two")
        .sortWithinPartitions("cloud", "one", "two", "doc_id")
        .select("cloud", "one", "two", "side", "doc_id", "shingles")
        .mapInArrow(compare, "a long, b long")
    )


def shingles_of(docs: DataFrame, words: int) -> DataFrame:
    """The full shingle set of every text."""

    def with_sets(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = [shingle_set(hashes, words).tobytes() for hashes in word_hashes(utf8_values(batch))]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["doc_id", "shingles"])

    return map_batches(docs, with_sets, "doc_id long, shingles binary")


def near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Groups documents whose sets of ``words``-word shingles are alike to ``percent`` or more.

    Returns one row per row of ``docs``: doc_id, n_shingles, component_id (the smallest doc_id
    that links reach) and kept (true for that document). Letters A-Z count as small. A text with
    fewer words than a shingle is one shingle; null and blank texts have none, are linked with
    nothing and kept. Rows that repeat a doc_id with an equal text share the group. Other columns
    are left out.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    all_sets = stored(sketches(docs, words), "sketches")
    classes = all_sets.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    sets = all_sets.join(classes, [all_sets.set_key == classes.set_key, all_sets.doc_id == classes.first_id], "left_semi")
    sets = sets.dropDuplicates(["doc_id"])
    found = stored(clouds(sets).select(F.col("node").alias("doc_id"), F.col("component").alias("cloud")), "clouds")
    members = stored(found.join(sets.select("doc_id", "n_shingles"), "doc_id"), "cloud-members")
    # Only documents in clouds are read again; their sets are never stored.
    sets_of = lambda ids: shingles_of(docs.join(ids, "doc_id", "left_semi"), words)
    groups = components(links_within(members, sets_of, percent))
    grouped = classes.join(groups, classes.first_id == groups.node, "left").select(
        "set_key", F.coalesce("component", "first_id").alias("component_id")
    )
    return (
        all_sets.drop("keys").join(grouped, "set_key", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups the whole ``documents`` table by three-word shingles with a likeness of 0.85."""
    return near_duplicates(table(spark, base_dir, "documents"), words=3, percent=85)
