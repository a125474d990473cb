"""Hard negatives against a comparison with every row."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tidewater.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, score int"


def plain(rows, every, positives=5, negatives=10):
    use = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, _ in rows if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    product = lambda a, b: sum(x * y for x, y in zip(a, b))
    lines = []
    for anchor, vector, own in {row[0]: row for row in use if row[0] % every == 0}.values():
        scored = sorted((-product(vector, v), i, label) for i, v, label in use if i != anchor)
        for p, positive, _ in [row for row in scored if row[2] == own][:positives]:
            fitting = [(i, s) for s, i, label in scored if label != own and 30 * -p <= 100 * -s <= 90 * -p][:negatives]
            lines += [(anchor, positive, rank, i, -p, -s) for rank, (i, s) in enumerate(fitting, 1)]
    return sorted(lines)


def made_up_vectors(n, width, seed):
    """Clusters of near vectors with noisy labels; some are equal, some are zero."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 0.3) for _ in range(width)] for _ in range(6)]
    rows = []
    for i in range(n):
        centre = rng.choice(centres)
        vector = [0.0] * width if i % 97 == 0 else [round(x + rng.gauss(0, 0.1), rng.choice([1, 4])) for x in centre]
        rows.append((i, vector, rng.choice([centres.index(centre), rng.randrange(6)]), 0))
    return rows + [(n + i, rows[-1][1], i % 3, 0) for i in range(40)]


@pytest.mark.parametrize("n,width,shard,leaf", [(700, 8, 150, 8), (500, 2, 8192, 4), (300, 24, 8192, 64)])
def test_equal_to_all_products(spark, monkeypatch, n, width, shard, leaf):
    monkeypatch.setattr(hn, "SHARD_ROWS", shard)
    monkeypatch.setattr(hn, "LEAF_ROWS", leaf)
    rows = made_up_vectors(n, width, n)
    found = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain(rows, 10)


def test_odd_rows(spark):
    vector = [1.0, 0.5]
    rows = made_up_vectors(60, 2, 1) + [
        (None, vector, 1, 0), (200, None, 1, 0), (210, vector, None, 0), (220, [1.0, None], 1, 0), (230, [math.nan, 1.0], 1, 0),
        (240, [math.inf, 1.0], 1, 0), (250, [], 1, 0), (260, [1.0], 2, 0),
    ]
    found = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain(rows, 10)


def test_a_repeated_anchor_counts_once(spark):
    rows = [(0, [1.0, 0.0], 1, 0)] * 2 + [(1, [1.0, 0.0], 1, 0), (2, [0.5, 1.0], 2, 0)]
    found = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0)
    assert [tuple(row) for row in found.collect()] == [(0, 1, 1, 2, 65536, 32768)]


def test_empty_table(spark):
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_leaves_outside_the_window_are_skipped():
    import numpy as np

    rows = np.array([row[1] for row in made_up_vectors(4000, 4, 2)])
    tree = hn.CoverTree(rows)
    queries = rows[1:50]
    best = np.sort(queries @ rows.T)[:, -5]
    bounds = tree.bounds(queries, best, np.full(len(best), math.inf))
    assert np.isinf(bounds).mean() > 0.5
