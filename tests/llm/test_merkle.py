"""The manifest against a plain tree in Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tidewater.llm import merkle

COLUMNS = ["doc_id", "lang", "text"]


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(values):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def plain_tree(nodes):
    """The top and, for each node, its siblings from the bottom up."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, k in enumerate(at):
            paths[i].append((nodes[k - 1], "") if k % 2 else ("", nodes[k + 1] if k + 1 < len(nodes) else ""))
        nodes = [h(*nodes[k : k + 2]) for k in range(0, len(nodes), 2)]
        at = [k // 2 for k in at]
    return nodes[0], paths


def plain_manifest(rows):
    branches = {}
    for row in rows:
        branches.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, plain_leaf(row), row))
    names = sorted(branches, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: plain_tree([leaf for _, _, leaf, _ in sorted(branches[name], key=lambda r: r[:3])]) for name in names}
    root, upper = plain_tree([trees[name][0] for name in names])
    lines = []
    for name, rest in zip(names, upper):
        for (_, _, leaf, row), path in zip(sorted(branches[name], key=lambda r: r[:3]), trees[name][1]):
            lines.append((row[0], name, leaf, trees[name][0], root, path + rest))
    return sorted(lines, key=repr)


def lines_of(df):
    return sorted(((r[0], r[1], r[2], r[3], r[4], [tuple(level) for level in r[5]]) for r in df.collect()), key=repr)


SIZES = [{"en": 1}, {"en": 2, None: 1}, {"en": 3, "fr": 5, "": 1, "é": 4, None: 17}, {"en": 1024, "de": 1025, "fr": 2500, None: 1}]


@pytest.mark.parametrize("sizes", SIZES)
def test_equal_to_a_plain_tree(spark, sizes):
    rows = [(i * 37 % 4999, lang, f"é{i}" if i % 5 else None) for lang, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("leaf", merkle.leaf(COLUMNS))
    assert lines_of(merkle.manifest(docs.repartition(7), "doc_id", "lang")) == plain_manifest(rows)


def test_repeated_rows_null_ids_and_clashing_columns(spark):
    rows = [(None, None, None)] * 3 + [(5, "en", "x")] * 4 + [(5, "en", "y"), (None, "en", "a" * 100_000)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("leaf", merkle.leaf(COLUMNS))
    docs = docs.withColumns({"node": F.lit(1), "slot": F.col("text"), "branch": F.lit("b")})
    found = merkle.manifest(docs, "doc_id", "lang", keep=["node", "branch"])
    assert found.columns == ["doc_id", "lang", "leaf", "subroot", "root", "proof", "node", "branch"]
    assert {tuple(row) for row in found.select("node", "branch").collect()} == {(1, "b")}
    assert lines_of(found) == plain_manifest(rows)


def test_a_proof_leads_to_the_root_from_its_own_leaf_only(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), (F.col("id") % 3).cast("string").alias("lang"), F.lit("t").alias("text"))
    docs = docs.withColumns({"leaf": merkle.leaf(COLUMNS), "other": merkle.leaf(["doc_id", "lang", F.lit("u")])})
    lines = merkle.manifest(docs, "doc_id", "lang", keep=["other"])
    same = lambda name: merkle.folded(F.col(name), F.col("proof")) == F.col("root")
    assert [tuple(row) for row in lines.groupBy(same("leaf"), same("other")).count().collect()] == [(True, False, 3000)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, leaf string")
    assert merkle.manifest(docs, "doc_id", "lang").count() == 0
