"""Hard negatives for contrastive training, searched in cover trees.

For an anchor vector, rows of its own label with the largest inner products are positives. Rows of
other labels that come close to a positive, but not too close, are its hard negatives.

The vectors are dealt into shards of bounded size, and each shard gets a cover tree. One more
component brings all of a shard's vectors to the same norm. Inner products with an anchor then only depend
on the angle, so a node's covering radius, the largest angle between its centre and a vector below it, bounds all
products under the node from both sides. The search goes down while a node may hold products in the wanted window,
takes the leaves with the best bounds first, and computes products there exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.texts import stored

SHARD_ROWS = 8192
LEAF_ROWS = 64  # on average

# Queries that go down a tree at once.
TOGETHER = 2048

FOUND = "anchor_id long, positive_id long, vec_id long, score long"


def matrix(vectors: pa.Array, width: int = 0) -> np.ndarray:
    """The vectors as rows; short ones are filled up with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy()
    width = max(width, int(sizes.max(initial=0)))
    if (sizes == width).all():
        return values.reshape(-1, width)
    rows = np.zeros((len(sizes), width))
    rows[np.arange(width) < sizes[:, None]] = values
    return rows


def widened(rows: np.ndarray, width: int) -> np.ndarray:
    return np.pad(rows, ((0, 0), (0, width - rows.shape[1]))) if rows.shape[1] < width else rows


class CoverTree:
    """Levels of centres over vectors of one norm; each level halves the distance between centres."""

    def __init__(self, vectors: np.ndarray) -> None:
        norms = np.square(vectors).sum(1)
        self.norm = math.sqrt(norms.max()) or 1.0
        unit = np.column_stack([vectors, np.sqrt(norms.max() - norms)]) / self.norm
        if not norms.any():
            unit[:, -1] = 1
        # The vector farthest from all centres so far is the next one, so that the first of them are a
        # sparse cover, and all of them a dense one.
        centres, gaps = [0], [math.inf]
        nearest = unit @ unit[0]
        own = np.zeros(len(unit), int)
        for i in range(1, math.ceil(len(unit) / LEAF_ROWS)):
            far = int(nearest.argmin())
            if nearest[far] >= 1 - 1e-12:
                break
            gaps.append(math.sqrt(2 - 2 * nearest[far]))
            centres.append(far)
            near = unit @ unit[far]
            own[near > nearest] = i
            nearest = np.maximum(near, nearest)
        centres, gaps = np.array(centres), np.array(gaps)
        sizes = [1]
        while sizes[-1] < len(centres):
            sizes.append(int(max(sizes[-1] + 1, (gaps > gaps[sizes[-1]] / 2).sum())))
        self.order = np.argsort(own, kind="stable")
        self.cuts = np.searchsorted(own[self.order], np.arange(len(centres) + 1))
        self.levels = []  # from the root down: centres, covering angles, and each centre's parent
        at = np.arange(len(centres))
        for upper, size in zip([*reversed(sizes[:-1]), 0], reversed(sizes)):
            cosines = (unit * unit[centres[at[own]]]).sum(1)
            angles = np.zeros(size)
            np.maximum.at(angles, at[own], np.arccos(np.clip(cosines, -1, 1)))
            parents = (unit[centres[:size]] @ unit[centres[:upper]].T).argmax(1) if upper else np.zeros(size, int)
            self.levels.append((vectors[centres[:size]], angles, parents))
            at = parents[at]
        self.levels.reverse()

    def bounds(self, queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The best product in its window that each query can find in each leaf; -inf for none."""
        lengths = np.sqrt(np.square(queries).sum(1))[:, None] * self.norm
        slack = 1e-6 * lengths + 1e-6
        for centres, angles, parents in self.levels:
            angle = np.arccos(np.clip(queries @ centres.T / np.maximum(lengths, 1e-300), -1, 1))
            most = lengths * np.cos(np.maximum(angle - angles, 0)) + slack
            least = lengths * np.cos(np.minimum(angle + angles, math.pi)) - slack
            inside = (most >= low[:, None]) & (least <= high[:, None])
            alive = inside if len(centres) == 1 else inside & alive[:, parents]
        return np.where(alive, np.minimum(most, high[:, None]), -math.inf)


def best(
    tree: CoverTree, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray,
    queries: np.ndarray, own: np.ndarray, own_labels: np.ndarray, low: np.ndarray, high: np.ndarray, same: bool, k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best rows of each query as its number, their ids and products; smaller ids win ties."""
    promise = tree.bounds(queries, low, high)
    leaves = np.argsort(-promise, axis=1, kind="stable")
    promise = np.take_along_axis(promise, leaves, 1)
    kth = np.full(len(queries), -math.inf)
    found = np.empty((3, 0))
    start, step = 0, 1
    while start < leaves.shape[1]:
        rows, places = np.nonzero((promise[:, start : start + step] >= kth[:, None]) & (promise[:, start : start + step] > -math.inf))
        if not len(rows):
            break
        visited = leaves[rows, places + start]
        order = np.argsort(visited, kind="stable")
        parts = [found]
        for group in np.split(order, np.flatnonzero(np.diff(visited[order])) + 1):
            asking, leaf = rows[group], visited[group[0]]
            members = tree.order[tree.cuts[leaf] : tree.cuts[leaf + 1]]
            scores = queries[asking] @ vectors[members].T
            fits = (scores >= np.maximum(low, kth)[asking, None]) & (scores <= high[asking, None])
            fits &= ((labels[members] == own_labels[asking, None]) == same) & (ids[members] != own[asking, None])
            query, member = np.nonzero(fits)
            parts.append(np.stack([asking[query], members[member], scores[query, member]]))
        found = np.concatenate(parts, 1)
        found = found[:, np.lexsort([ids[found[1].astype(int)], -found[2], found[0]])]
        query = found[0].astype(int)
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kth[query[rank == k - 1]] = found[2, rank == k - 1]
        found = found[:, rank < k]
        start, step = start + step, step * 2
    return found[0].astype(int), ids[found[1].astype(int)], found[2].astype(np.int64)


def searched(batches: Iterator[pa.RecordBatch], same: bool, k: int) -> Iterator[pa.RecordBatch]:
    """Builds the tree of each shard from its vectors, which come first, and answers its queries."""
    shard, waiting, tree = None, [], None
    for batch in batches:
        step = batch.column(0).to_numpy() * 2 + batch.column(1).cast(pa.int8()).to_numpy()
        for start, stop in zip(edges := np.flatnonzero(np.diff(step, prepend=-1)), [*edges[1:], len(step)]):
            rows = batch.slice(start, stop - start)
            if step[start] // 2 != shard:
                shard, waiting, tree = step[start] // 2, [], None
            if not step[start] % 2:
                waiting.append(rows)
                continue
            if not waiting:
                continue  # an empty shard has nothing to find
            if tree is None:
                width = max(matrix(part.column(4)).shape[1] for part in waiting)
                vectors = np.concatenate([matrix(part.column(4), width) for part in waiting])
                ids, labels = (np.concatenate([part.column(i).to_numpy() for part in waiting]) for i in (2, 5))
                tree = CoverTree(vectors)
            for first in range(0, rows.num_rows, TOGETHER):
                part = rows.slice(first, TOGETHER)
                asked = matrix(part.column(4))[:, : vectors.shape[1]]  # what no vector has adds nothing
                anchor, positive, label, low, high = (part.column(i).to_numpy() for i in (2, 3, 5, 6, 7))
                query, found, score = best(tree, vectors, ids, labels, widened(asked, vectors.shape[1]), anchor, label, low, high, same, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor[query]), pa.array(positive[query]), pa.array(found), pa.array(score)], ["anchor_id", "positive_id", "vec_id", "score"]
                )


def nearest(vectors: DataFrame, queries: DataFrame, same: bool, k: int) -> DataFrame:
    """For each query the ``k`` best of all vectors with the same or another label, with their ranks.

    Every shard sees every query and answers with at most ``k`` rows.
    """
    shards = max(1, math.ceil(vectors.count() / SHARD_ROWS))
    columns = ["shard", "asks", "vec_id", "positive_id", "vector", "label", "low", "high"]
    none = F.lit(0.0)
    members = vectors.select(
        F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard"), F.lit(False).alias("asks"), "vec_id", F.lit(0).cast("long").alias("positive_id"),
        "vector", "label", none.alias("low"), none.alias("high"),
    )
    asking = queries.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).withColumn("asks", F.lit(True))
    found = (
        members.unionByName(asking.select(*columns)).repartition(shards, "shard").sortWithinPartitions("shard", "asks")
        .mapInArrow(lambda batches: searched(batches, same, k), FOUND)
    )
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, lowest: int = 30, highest: int = 90, scale: int = 256
) -> DataFrame:
    """The hard negatives of every anchor and positive among all of ``rows``.

    ``rows`` has vec_id, embedding and label. Components are rounded down to multiples of 1 / ``scale``,
    so that products are whole numbers (exact up to 2 ** 53). An anchor's positives are the first rows
    of its label, itself left out; its negatives the first rows of other labels whose product is
    between ``lowest`` and ``highest`` percent of the positive's. Larger products come first, then smaller ids.

    Rows without an id or a label, and vectors that are null or have a null, infinite or undefined
    component, take no part. Missing components of short vectors count as zero. Rows that repeat an
    id are candidates each, but one anchor. Returns anchor_id, positive_id, rank, negative_id,
    positive_score and negative_score. Other columns don't matter.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite
    vectors = stored(
        rows.where(usable).select(
            F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"), F.xxhash64(F.col("label").cast("string")).alias("label"),
            F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
        ),
        "vectors",
    )
    anchors = vectors.where("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("own")).select("vec_id", "own.*")
    anywhere = {"positive_id": F.lit(0).cast("long"), "low": F.lit(-math.inf), "high": F.lit(math.inf)}
    near = nearest(vectors, anchors.withColumns(anywhere), True, positives)
    near = stored(near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    window = {name: rounded(F.col("positive_score") * percent / 100).cast("double") for name, rounded, percent in (("low", F.ceil, lowest), ("high", F.floor, highest))}
    queries = near.withColumns(window).join(anchors.withColumnRenamed("vec_id", "anchor_id"), "anchor_id").withColumnRenamed("anchor_id", "vec_id")
    found = nearest(vectors, queries, False, negatives)
    return found.join(near, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
