"""Change-level operators: pick the image, fit it to the declared schema, tag, split, compact.

A *change* is one element of a row event's ``rows`` list, positioned by ``(log_pos, row_idx)``.
The order columns are always explicit: source timestamps are not monotonic, so they never
order changes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.columns import (
    image_for,
    is_one_of_tables,
    is_row_event,
    key_text,
    null_token_applied,
    op_code,
    required_value,
    strict_typed_value,
    table_key,
    table_key_is,
)
from tidewater.operators.events import unique_events
from tidewater.spec import SpecSet, TableSpec

ORDER = ["log_pos", "row_idx"]


def table_changes(
    events: DataFrame, table: str | None = None, dedupe: bool = True, keep: Sequence[str] = ()
) -> DataFrame:
    """Changes of row events, optionally of one table key, with ``op`` and ``image``.

    The table filter is written on ``schema_name``/``table_name`` so the scan prunes row
    groups. With ``dedupe`` the table's events are made unique per log position first;
    last-change-wins operators can skip that, because a repeat is the same change at the same
    position and so can never change which change is last. ``keep`` names further event columns
    to return.
    """
    src = events.where(is_row_event())
    if table is not None:
        src = src.where(table_key_is(table))
    if dedupe:
        src = unique_events(src)
    flat = src.select(
        *keep,
        "log_pos",
        "server_id",
        "schema_name",
        "table_name",
        "timestamp",
        "xid",
        op_code().alias("op"),
        F.posexplode("rows").alias("row_idx", "r"),
    )
    return flat.select(
        *keep,
        "log_pos",
        F.col("row_idx").cast("int").alias("row_idx"),
        "server_id",
        table_key().alias("table_key"),
        "timestamp",
        "op",
        F.col("r.values").alias("values"),
        F.col("r.before_values").alias("before_values"),
        F.col("r.after_values").alias("after_values"),
    ).withColumn("image", image_for())


def configured_changes(events: DataFrame, specs: SpecSet, dedupe: bool = True) -> DataFrame:
    """Changes of every configured table (with ``dedupe``, one log position counted once)."""
    src = events.where(is_row_event()).where(is_one_of_tables(s.table_key for s in specs))
    return table_changes(src, None, dedupe=dedupe)


def row_image(events: DataFrame, specs: SpecSet) -> DataFrame:
    """Image and primary-key text of each change of a configured table."""
    ch = configured_changes(events, specs)
    key_expr = None
    for s in specs:
        k = key_text(F.col("image"), s.key_columns)
        key_expr = (
            F.when(F.col("table_key") == s.table_key, k)
            if key_expr is None
            else key_expr.when(F.col("table_key") == s.table_key, k)
        )
    return ch.select(
        "table_key",
        "log_pos",
        "row_idx",
        "op",
        "image",
        key_expr.alias("key_text") if key_expr is not None else F.lit(None).cast("string"),
    )


def project_columns(
    changes: DataFrame,
    spec: TableSpec,
    image: str = "image",
    apply_null_token: bool = False,
    keep: list[str] | None = None,
) -> DataFrame:
    """Declared columns as text, in declared order; the job fails if a column is absent."""
    cols = []
    for name in spec.column_names:
        raw = required_value(F.col(image), name)
        if apply_null_token:
            raw = null_token_applied(raw, spec.null_token)
        cols.append(raw.alias(name))
    return changes.select(*(keep or []), *cols)


def typed_columns(spec: TableSpec, image: Column, apply_null_token: bool = True) -> list[Column]:
    """Declared columns with declared types, failing on absent columns or invalid values."""
    out = []
    for name, _ in spec.columns:
        raw = required_value(image, name)
        if apply_null_token:
            raw = null_token_applied(raw, spec.null_token)
        out.append(strict_typed_value(raw, spec.spark_type(name), name).alias(name))
    return out


def cast_types(changes: DataFrame, spec: TableSpec, keep: list[str] | None = None) -> DataFrame:
    return changes.select(*(keep or []), *typed_columns(spec, F.col("image")))


def action_tags(op: Column | None = None) -> dict[str, Column]:
    """Merge action and is-update flag; a delete counts as an update."""
    op = F.col("op") if op is None else op
    return {
        "_action": F.when(op == "d", F.lit("DELETE")).otherwise(F.lit("INSERT")),
        "_is_update": op != "c",
    }


def split_key_changes(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Turns each key-changing update into a delete of the old key and an update of the new.

    Every change gets ``part`` 0; a key-changing update yields ``(part 0, d, before image)``
    and ``(part 1, u, after image)`` at its position. Keys are compared as typed values, so
    ``'012'`` and ``'12'`` are the same BIGINT key. The result keeps ``image`` as the image the
    part carries.
    """
    key_changed = None
    for k in spec.key_columns:
        t = spec.spark_type(k)
        before = strict_typed_value(F.col("before_values").getItem(k), t, k)
        after = strict_typed_value(F.col("after_values").getItem(k), t, k)
        diff = ~before.eqNullSafe(after)
        key_changed = diff if key_changed is None else (key_changed | diff)
    is_move = (F.col("op") == "u") & key_changed
    parts = F.when(
        is_move,
        F.array(
            F.struct(F.lit(0).alias("part"), F.lit("d").alias("op"), F.col("before_values").alias("image")),
            F.struct(F.lit(1).alias("part"), F.lit("u").alias("op"), F.col("after_values").alias("image")),
        ),
    ).otherwise(
        F.array(F.struct(F.lit(0).alias("part"), F.col("op").alias("op"), F.col("image").alias("image")))
    )
    rest = [c for c in changes.columns if c not in ("op", "image")]
    return changes.select(*rest, F.inline(parts))


def last_change_per_key(
    typed: DataFrame, keys: list[str], payload: list[str], order: list[str] | None = None
) -> DataFrame:
    """Keeps the last change per key (deletes kept as rows), by the explicit order columns.

    Written as ``max(struct(order..., payload...))`` grouped by key: a decomposable
    aggregate, so every map task reduces a hot key to one row before the shuffle and no
    single task ever holds all changes of a key. Rows with a NULL key are left out: plain
    key equality never matches them.
    """
    order = order or ORDER
    not_null = None
    for k in keys:
        c = F.col(k).isNotNull()
        not_null = c if not_null is None else not_null & c
    w = (
        typed.where(not_null)
        .groupBy(*keys)
        .agg(F.max(F.struct(*order, *payload)).alias("_w"))
    )
    return w.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in order + payload])


def compact(typed: DataFrame, spec: TableSpec, order: list[str] | None = None) -> DataFrame:
    """Last change per primary key of typed changes, tagged for the merge."""
    keys = list(spec.key_columns)
    payload = ["op", *spec.value_columns]
    last = last_change_per_key(typed, keys, payload, order)
    return last.withColumns(action_tags())


def typed_table_changes(
    events: DataFrame,
    spec: TableSpec,
    dedupe: bool = False,
    split: bool = True,
    apply_null_token: bool = True,
) -> DataFrame:
    """Typed changes of one table: order columns, ``op``, ``part`` and the declared columns."""
    ch = table_changes(events, spec.table_key, dedupe=dedupe)
    if split:
        ch = split_key_changes(ch, spec)
    else:
        ch = ch.withColumn("part", F.lit(0))
    return ch.select(
        "log_pos",
        "row_idx",
        "part",
        "server_id",
        "timestamp",
        "op",
        *typed_columns(spec, F.col("image"), apply_null_token),
    )


def net_changes(events: DataFrame, spec: TableSpec, split: bool = True) -> DataFrame:
    """The log as one net change set: last change per key, key-changing updates split."""
    typed = typed_table_changes(events, spec, dedupe=False, split=split)
    return compact(typed, spec, order=["log_pos", "row_idx", "part"])
