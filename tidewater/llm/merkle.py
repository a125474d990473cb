"""Merkle manifest of a dataset: a hash tree per branch of the rows, and one over the branches.

Every row is a leaf. The leaves of a branch, such as a language, stand in the order of their ids.
Neighbouring pairs are hashed into parents until one node is left, the branch's subroot; a node
without a partner is hashed alone. The subroots give the root in the same way. With the other nodes on
its path, the proof, a row can later be checked against the root without reading any other row.

All rows stay in place while the tree grows: on level ``n`` the nodes are the rows whose slot is a
multiple of ``2 ** n``, so siblings are ``lag`` and ``lead`` columns with that fixed offset. A branch is
cut into spans of ``SPAN`` slots, which are windows of their own; the tops of the spans are the leaves
of the next pass. No task ever holds more than a span, however large a branch is.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.texts import stored

# Levels of the tree that one pass of windows adds, and the slots of their windows.
LEVELS = 10
SPAN = 2**LEVELS


def hashed(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the texts in a row."""
    return F.sha2(F.concat(*parts), 256)


def leaf(columns: Sequence[str | Column]) -> Column:
    """Hash of a row's values, each with its length in bytes, so that no two rows look alike."""
    texts = [(F.col(column) if isinstance(column, str) else column).cast("string") for column in columns]
    return hashed(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts])


def folded(node: Column, proof: Column) -> Column:
    """The root that a leaf leads to with the siblings in ``proof``."""
    return F.aggregate(proof, node, lambda below, level: hashed(level.left, below, level.right))


def in_slots(rows: DataFrame) -> DataFrame:
    """Numbers the rows of each ``branch`` by ``key``, then ``node``, from 0, and counts them.

    Rows are sorted in ranges, and each range goes on counting where the one before has stopped.
    """
    order = ["branch", "key", "node", "given"]
    rows = rows.withColumn("given", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    place = F.monotonically_increasing_id()  # its upper bits name the range, the others count in it
    placed = stored(rows.drop("given").withColumn("place", place).withColumn("range", F.shiftright("place", 33)), "sorted-leaves")
    ranges = placed.groupBy("branch", "range").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    branch = Window.partitionBy("branch")
    before = F.sum("n").over(branch.orderBy("range")) - F.col("n")
    ranges = ranges.select("branch", "range", (before - F.col("first")).alias("shift"), F.sum("n").over(branch).alias("size"))
    return placed.join(ranges, ["branch", "range"]).withColumn("slot", F.col("place") + F.col("shift")).drop("place", "range", "shift")


def climbed(nodes: DataFrame) -> DataFrame:
    """Adds the siblings on each row's way up its span as ``path``; ``node`` becomes the span's top.

    Only the first row of a span has the top.
    """
    # A column of its own, so that all levels share one exchange and one sort.
    nodes = nodes.withColumn("span", F.shiftright("slot", LEVELS))
    slot, node, span = F.col("slot"), F.col("node"), Window.partitionBy("branch", "span").orderBy("slot")
    levels = [f"level_{i}" for i in range(LEVELS)]
    for i, level in enumerate(levels):
        step = 2**i
        grows = F.col("size") > step  # the level has more than one node
        is_first, is_second = slot % (2 * step) == 0, slot % (2 * step) == step
        left = F.coalesce(F.when(is_second, F.lag("node", step).over(span)), F.lit(""))
        right = F.coalesce(F.when(is_first, F.lead("node", step).over(span)), F.lit(""))
        nodes = nodes.withColumn(level, F.when(grows & (is_first | is_second), F.struct(left.alias("left"), right.alias("right"))))
        parent = F.when(grows, hashed(node, F.col(level).right)).otherwise(node)
        nodes = nodes.withColumn("node", F.when(is_first, parent))
    # The nearest row before that is a node of the level is the ancestor of all rows up to the next.
    so_far = span.rowsBetween(Window.unboundedPreceding, 0)
    path = F.filter(F.array(*[F.last(level, ignorenulls=True).over(so_far) for level in levels]), lambda level: level.isNotNull())
    return nodes.withColumn("path", path).drop(*levels)


def with_proofs(nodes: DataFrame, above: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Adds the whole path to the root to each row; ``above`` goes on from one node per branch."""
    low = stored(climbed(nodes), "hash-paths")
    tops = low.where(F.col("slot") % SPAN == 0).select(
        "branch", F.shiftright("slot", LEVELS).alias("slot"), F.ceil(F.col("size") / SPAN).alias("size"), "node"
    )
    upper = above(tops) if tops.where("size > 1").isEmpty() else with_proofs(tops, above)
    upper = upper.select("branch", F.col("slot").alias("span"), F.col("path").alias("rest"), "subroot", "root")
    return (
        low.drop("node").join(upper, ["branch", "span"])
        .withColumn("path", F.concat("path", "rest")).drop("span", "rest")
    )


def over_branches(subroots: DataFrame) -> DataFrame:
    """The tree over the branches, in their order; its top is the root."""
    rows = subroots.select(F.lit("").alias("branch"), F.col("branch").alias("key"), "node", F.col("node").alias("kept"))
    no_path = F.array().cast("array<struct<left:string,right:string>>")
    root = lambda tops: tops.select("branch", "slot", no_path.alias("path"), F.col("node").alias("subroot"), F.col("node").alias("root"))
    tree = with_proofs(in_slots(rows), root)
    return tree.select(F.col("key").alias("branch"), F.lit(0).alias("slot"), "path", F.col("kept").alias("subroot"), "root")


def manifest(rows: DataFrame, id_col: str, branch_col: str, leaf_col: str = "leaf", keep: Sequence[str] = ()) -> DataFrame:
    """One line per row: id, branch, leaf, subroot, root, proof and the columns of ``keep``.

    ``proof`` has the siblings to the left and to the right for each level, from the leaf up, as
    ``folded`` takes them. Branches are compared as text, byte by byte; rows without one are a branch of
    their own, the first. A null id comes first. Rows with equal ids are ordered by their leaves, so
    that the root doesn't depend on how the table is stored. An empty table has no lines, so no root.
    """
    branch = F.col(branch_col).cast("string")
    kept = F.struct(F.col(branch_col).alias("branch"), F.col(leaf_col).alias("leaf"), *[F.col(name).alias(f"keep_{i}") for i, name in enumerate(keep)])
    nodes = rows.select(
        # Marked texts, so that no branch is null and the missing one comes first.
        F.coalesce(F.concat(F.lit("="), branch), F.lit("")).alias("branch"),
        F.col(id_col).alias("key"), F.col(leaf_col).alias("node"), kept.alias("kept"),
    )
    return with_proofs(in_slots(nodes), over_branches).select(
        F.col("key").alias(id_col), F.col("kept.branch").alias(branch_col), F.col("kept.leaf").alias("leaf"), "subroot", "root",
        F.col("path").alias("proof"), *[F.col(f"kept.keep_{i}").alias(name) for i, name in enumerate(keep)],
    )
