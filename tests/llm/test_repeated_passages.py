"""Removal of repeated passages against a dictionary of every window."""

import random

import pytest

from tidewater.llm import repeated_passages
from tidewater.llm.repeated_passages import without_repeats


def plain_removal(rows, window):
    """Each row's words that no smaller id has in a window, by looking at all windows."""
    words = [(i, (text or "").encode().split()) for i, text in rows]
    order = lambda i: (i is None, i or 0)
    least = {}
    for i, own in words:
        for k in range(len(own) - window + 1):
            key = tuple(own[k : k + window])
            least[key] = min(least.get(key, order(i)), order(i))
    result = []
    for i, own in words:
        gone = set()
        for k in range(len(own) - window + 1):
            if least[tuple(own[k : k + window])] < order(i):
                gone.update(range(k, k + window))
        kept = [word for k, word in enumerate(own) if k not in gone]
        result.append((i, len(own), len(gone), b" ".join(kept).decode()))
    return sorted(result, key=repr)


def made_up_documents():
    """Random words with passages of many lengths that wander between documents, and odd rows."""
    rng = random.Random(11)
    word = lambda: rng.choice("abcdefghij") + rng.choice("klmnopqrst") + rng.choice(["", "é", " x"])
    passages = [[word() for _ in range(n)] for n in (31, 49, 50, 51, 80, 300)]
    rows = [(None, " ".join(passages[5])), (None, " ".join(passages[5])), (3, None), (4, ""), (5, " \t\n"), (6, "a " * 400)]
    for i in range(7, 150):
        parts = [[word() for _ in range(rng.randint(0, 40))]]
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(passages)
            start = rng.randrange(len(passage)) if rng.random() < 0.4 else 0
            parts += [passage[start:], [word() for _ in range(rng.randint(0, 40))]]
        rows.append((i, rng.choice([" ", "\n", " \t "]).join(sum(parts, []))))
    rows += [(200, " ".join(passages[4])), (200, " ".join(passages[4])), (200, " ".join(passages[3])), (201, "a " * 60), (202, "b " + " c" * 49)]
    return rows


@pytest.mark.parametrize("window,partitions", [(50, 8), (31, 3)])
def test_equal_to_all_windows(spark, window, partitions):
    rows = made_up_documents()
    docs = spark.createDataFrame([(i, text, 1, 2) for i, text in rows], "doc_id long, text string, n_words int, key int")
    got = sorted(map(tuple, without_repeats(docs.repartition(partitions), window).collect()), key=repr)
    assert got == plain_removal(rows, window)


def test_one_passage_in_every_document_over_many_partitions(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    rows = [(i, f"own{i} {passage}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    small = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in small}
    for name, value in small.items():
        spark.conf.set(name, value)
    try:
        got = {row.doc_id: row.n_removed for row in without_repeats(docs).collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert got == {i: 60 if i else 0 for i in range(400)}


def test_cover_has_every_difference():
    cover, period = repeated_passages.COVER, repeated_passages.PERIOD
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_short_windows_are_refused(spark):
    with pytest.raises(ValueError):
        without_repeats(spark.createDataFrame([], "doc_id long, text string"), 30)


def test_whole_table(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    rows = [(row.doc_id, row.text) for row in docs.select("doc_id", "text").collect()]
    want = plain_removal(rows, 50)
    assert sum(row[2] for row in want) > 0
    assert sorted(map(tuple, without_repeats(docs).collect()), key=repr) == want
