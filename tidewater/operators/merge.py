"""Keyed merge of a net change set into a destination table.

Parquet has no ``MERGE``, so the merge is a join. The convergent form is
``target LEFT ANTI JOIN changed keys UNION live changes``: each side is shuffled once on the
key (or the change set is broadcast when adaptive execution measures it small at run time),
and a full outer join, which always shuffles both sides, is avoided.

Keys compare with plain equality, so a NULL key in the target never matches and its rows
stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.spec import TableSpec


def _keys(spec: TableSpec) -> list[str]:
    return list(spec.key_columns)


def merge_convergent(target: DataFrame, net: DataFrame, spec: TableSpec) -> DataFrame:
    """Each changed key ends with exactly its last change: one row of the image, or none."""
    keys = _keys(spec)
    # Reading ``op`` keeps the changed-keys side on the same aggregate as the live side, so
    # both share one shuffle of the log (a reused exchange) instead of scanning it twice.
    changed = net.where(F.col("op").isNotNull()).select(*keys)
    kept = target.join(changed, on=keys, how="left_anti")
    live = net.where(F.col("op") != "d").select(*spec.column_names)
    return kept.select(*spec.column_names).unionByName(live)


def merge_delete_only(target: DataFrame, net: DataFrame, spec: TableSpec) -> DataFrame:
    """Only the matched-delete clause: drop target rows whose key's last change is a delete."""
    keys = _keys(spec)
    deletes = net.where(F.col("op") == "d").select(*keys)
    return target.join(deletes, on=keys, how="left_anti").select(*spec.column_names)


def merge_update_rows(target: DataFrame, net: DataFrame, spec: TableSpec) -> DataFrame:
    """Target rows the matched-update clause rewrites, after the rewrite (NULLs overwrite)."""
    keys = _keys(spec)
    updates = net.where(F.col("op") == "u").select(
        *keys, *[F.col(c).alias(f"_new_{c}") for c in spec.value_columns]
    )
    joined = target.select(*keys).join(updates, on=keys, how="inner")
    return joined.select(*keys, *[F.col(f"_new_{c}").alias(c) for c in spec.value_columns]).select(
        *spec.column_names
    )


def merge_insert_rows(target: DataFrame, net: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows the unmatched-insert clause adds: winning creates and updates of absent keys."""
    keys = _keys(spec)
    inserts = net.where(F.col("op").isin("c", "u"))
    return inserts.join(target.select(*keys), on=keys, how="left_anti").select(*spec.column_names)


def merge_literal(target: DataFrame, net: DataFrame, spec: TableSpec) -> DataFrame:
    """The three-clause merge exactly as written: update, delete, insert-when-not-matched.

    A matched create changes nothing, an unmatched delete does nothing, and an update of a
    missing key inserts it.
    """
    keys = _keys(spec)
    vals = spec.value_columns
    hits = net.select(*keys, F.col("op").alias("_op"), *[F.col(c).alias(f"_new_{c}") for c in vals])
    joined = target.join(hits, on=keys, how="left")
    is_update = F.col("_op") == "u"
    rewritten = joined.where(F.col("_op").isNull() | (F.col("_op") != "d")).select(
        *keys,
        *[F.when(is_update, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) for c in vals],
    )
    return rewritten.select(*spec.column_names).unionByName(merge_insert_rows(target, net, spec))


def merge_metrics(target: DataFrame, net: DataFrame, spec: TableSpec) -> DataFrame:
    """Counts of what a convergent merge does, plus the merged row count, as one row."""
    keys = _keys(spec)
    target_keys = target.where(
        F.col(keys[0]).isNotNull()
    ).select(*keys).distinct().withColumn("_in_target", F.lit(True))
    tagged = net.join(target_keys, on=keys, how="left").select(
        "op", F.col("_in_target").isNotNull().alias("_in_t"), F.lit(False).alias("_kept")
    )
    # Target rows of unchanged keys, NULL keys and repeats included, survive the merge.
    kept = target.join(net.select(*keys), on=keys, how="left_anti").select(
        F.lit(None).cast("string").alias("op"), F.lit(False).alias("_in_t"), F.lit(True).alias("_kept")
    )
    in_t = F.col("_in_t")
    live = F.col("op").isin("c", "u")
    return tagged.unionByName(kept).agg(
        F.count(F.when(live & ~in_t, 1)).alias("inserted"),
        F.count(F.when(live & in_t, 1)).alias("updated"),
        F.count(F.when((F.col("op") == "d") & in_t, 1)).alias("deleted"),
        F.count(F.when((F.col("op") == "d") & ~in_t, 1)).alias("missed_deletes"),
        F.count(F.when(live | F.col("_kept"), 1)).alias("final_rows"),
    )


# Columns a versioned destination stores beside the declared ones.
POSITION_COLUMNS = ["_log_pos", "_row_idx"]
DELETED = "_deleted"


def versioned_schema(spec: TableSpec):
    from pyspark.sql import types as T

    return T.StructType(
        spec.schema.fields
        + [
            T.StructField("_log_pos", T.LongType()),
            T.StructField("_row_idx", T.IntegerType()),
            T.StructField(DELETED, T.BooleanType()),
        ]
    )


def as_versioned(target: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows of an unversioned destination: no position (older than any change), not deleted."""
    return target.select(
        *spec.column_names,
        F.lit(None).cast("bigint").alias("_log_pos"),
        F.lit(None).cast("int").alias("_row_idx"),
        F.lit(False).alias(DELETED),
    )


def merge_versioned(target: DataFrame, net: DataFrame, spec: TableSpec) -> DataFrame:
    """Applies each key's net change only if it is newer than the position the target holds.

    ``target`` is a versioned destination (declared columns, ``_log_pos``, ``_row_idx``,
    ``_deleted``); ``net`` holds one change per key with ``log_pos``, ``row_idx`` and ``op``.
    A delete is kept as a marker row so that an older change landing later cannot bring the
    key back. Rows without a position count as older than any change. The result is the same
    whatever order and batch split the changes arrive in.
    """
    keys = _keys(spec)
    npos = F.struct(F.col("_n_log_pos"), F.col("_n_row_idx"))
    tpos = F.struct(F.col("_log_pos"), F.col("_row_idx"))
    incoming = net.select(
        *keys, F.col("log_pos").alias("_n_log_pos"), F.col("row_idx").cast("int").alias("_n_row_idx")
    )
    tagged = target.join(incoming, on=keys, how="left")
    as_new = F.col("_log_pos").isNotNull() & (tpos >= npos)
    kept = tagged.where(F.col("_n_log_pos").isNull() | as_new).select(*spec.column_names, *POSITION_COLUMNS, DELETED)
    # Only the few keys whose change is not newer are joined back, never the whole target.
    held = target.join(incoming, on=keys).where(as_new).select(*keys)
    newer = net.join(held, on=keys, how="left_anti").select(
        *spec.column_names,
        F.col("log_pos").alias("_log_pos"),
        F.col("row_idx").cast("int").alias("_row_idx"),
        (F.col("op") == "d").alias(DELETED),
    )
    return kept.unionByName(newer)


def visible(versioned: DataFrame, spec: TableSpec, with_positions: bool = False) -> DataFrame:
    """Live rows of a versioned destination: delete markers hidden."""
    cols = spec.column_names + (POSITION_COLUMNS if with_positions else [])
    return versioned.where(~F.col(DELETED)).select(*cols)


def replay_literal(target: DataFrame, winners: DataFrame, spec: TableSpec) -> DataFrame:
    """Result of applying per-batch net changes through the literal merge, batch after batch.

    ``winners`` holds the last change per key within each batch (``batch_no``, ``op`` and the
    declared columns). Keys never interact under the literal clauses (a key-changing update
    acts on its new key only), so the batches fold per key:

    * after a key's last delete, the first later change inserts its row and every later
      update rewrites it, while later creates change nothing;
    * a key with no delete keeps its target rows (all of them, repeats included) and takes the
      values of its last update, or, when it had no rows, behaves as after a delete.

    That fold is a grouped aggregate per key, so no batch is ever applied one at a time and
    a hot key is reduced by partial aggregation. NULL keys never match: each batch whose last
    NULL-key change is a create or update inserts that row.
    """
    keys = _keys(spec)
    vals = spec.value_columns
    k = F.col(keys[0])
    payload = F.struct(F.col("batch_no"), *[F.col(c) for c in vals])
    nonnull = winners.where(k.isNotNull())
    last_delete = nonnull.groupBy(*keys).agg(
        F.max(F.when(F.col("op") == "d", F.col("batch_no"))).alias("_last_d")
    )
    after = nonnull.join(last_delete, on=keys).where(
        F.col("_last_d").isNull() | (F.col("batch_no") > F.col("_last_d"))
    )
    folded = after.groupBy(*keys).agg(
        F.min(payload).alias("_first"),
        F.max(F.when(F.col("op") == "u", payload)).alias("_last_u"),
        F.count(F.lit(1)).alias("_n_after"),
    )
    state = last_delete.join(folded, on=keys, how="left")
    # Target rows survive unless a delete came; an update after any delete-free history rewrites them.
    tagged = target.join(state, on=keys, how="left")
    survivors = tagged.where(F.col("_last_d").isNull()).select(
        *keys,
        *[
            F.when(F.col("_last_u").isNotNull(), F.col(f"_last_u.{c}")).otherwise(F.col(c)).alias(c)
            for c in vals
        ],
    )
    target_keys = target.where(k.isNotNull()).select(*keys).distinct().withColumn("_in_t", F.lit(True))
    fresh = state.where(F.col("_first").isNotNull()).join(target_keys, on=keys, how="left")
    # Keys inserted by the merge: their target rows were deleted, or they never had any.
    inserted = fresh.where(F.col("_last_d").isNotNull() | F.col("_in_t").isNull()).select(
        *keys,
        *[
            F.when(F.col("_last_u").isNotNull(), F.col(f"_last_u.{c}"))
            .otherwise(F.col(f"_first.{c}"))
            .alias(c)
            for c in vals
        ],
    )
    null_key_inserts = (
        winners.where(k.isNull() & F.col("op").isin("c", "u")).select(*keys, *vals)
    )
    return (
        survivors.select(*spec.column_names)
        .unionByName(inserted.select(*spec.column_names))
        .unionByName(null_key_inserts.select(*spec.column_names))
    )
