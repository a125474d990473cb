"""Event-level operators: scan listing, repeat removal, row-event filter, fan-out, envelope.

Repeated deliveries of one log position are identical copies, so removing them is a
distinct over the event's scalar columns (a hash aggregate with map-side combine) rather
than a sort. Operators that keep the nested row images remove repeats with
``dropDuplicates(["log_pos"])`` instead, since map columns cannot be grouping keys.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.columns import is_row_event, n_rows, op_code, table_key

EVENT_COLUMNS = [
    "log_pos",
    "server_id",
    "log_file",
    "schema_name",
    "table_name",
    "kind",
    "timestamp",
    "xid",
    "statement",
]

# Events whose repeats are removed together in one task; with usual row images they take about 50 MB.
EVENTS_PER_PART = 100_000

# Most events of one task where the log is too long for that: about 1 GB.
MOST_EVENTS_PER_PART = 2_000_000


def log_listing(events: DataFrame) -> DataFrame:
    """Every landed event with its row count; repeats and all kinds kept."""
    return events.select(*EVENT_COLUMNS, n_rows().alias("n_rows"))


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per log position; all kinds kept."""
    return log_listing(events).distinct()


def parts_for(events: DataFrame) -> int:
    """Number of parts in which repeats are removed, so that a part stays small however long the log is.

    Up to ``spark.shuffle.sort.bypassMergeThreshold`` parts, tasks write what they deal out straight to
    disk; beyond it they hold all of it in memory first, so more are taken only for very long logs.
    Counting reads no row image. Streams can't be counted ahead and keep the session's number.
    """
    conf = events.sparkSession.conf
    parts = int(conf.get("spark.sql.shuffle.partitions"))
    if events.isStreaming:
        return parts
    unheld = int(conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    n = events.count()
    wanted = max(parts, math.ceil(n / EVENTS_PER_PART))
    return max(1, min(wanted, unheld), math.ceil(n / MOST_EVENTS_PER_PART))


def dealt_by_position(rows: DataFrame, parts: int) -> DataFrame:
    """Rows dealt by log position into ``parts`` parts.

    Removing repeats afterwards holds one part in memory. The number is given so that Spark doesn't
    merge parts until there are only as many as cores, each growing with the log.
    """
    return rows.repartition(parts, "log_pos")


def unique_events(events: DataFrame) -> DataFrame:
    """One event per log position, nested row images kept.

    Images can't be in a hash aggregate, so they are sorted: once, in small parts, and not in each
    split of the scan as well.
    """
    return dealt_by_position(events, parts_for(events)).dropDuplicates(["log_pos"])


def filter_row_events(events: DataFrame) -> DataFrame:
    """Write, update and delete events only (exact kinds), one per log position."""
    return (
        events.where(is_row_event())
        .select(
            "log_pos",
            "server_id",
            "schema_name",
            "table_name",
            "kind",
            "timestamp",
            "xid",
            n_rows().alias("n_rows"),
        )
        .distinct()
    )


def flatten(events: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per changed source row; ``row_idx`` is its position in the event from 0."""
    src = events.where(is_row_event())
    if dedupe:
        src = unique_events(src)
    return src.select(
        "log_pos",
        "server_id",
        "schema_name",
        "table_name",
        "kind",
        "timestamp",
        "xid",
        F.posexplode("rows").alias("row_idx", "r"),
    ).select(
        "log_pos",
        F.col("row_idx").cast("int").alias("row_idx"),
        "server_id",
        "schema_name",
        "table_name",
        "kind",
        "timestamp",
        "xid",
        F.col("r.values").alias("values"),
        F.col("r.before_values").alias("before_values"),
        F.col("r.after_values").alias("after_values"),
    )


def envelope(flat: DataFrame) -> DataFrame:
    """Before/after change records: c has ``after`` only, u both, d ``before`` only."""
    op = op_code()
    return flat.select(
        "log_pos",
        "row_idx",
        table_key().alias("table_key"),
        op.alias("op"),
        F.when(op == "u", F.col("before_values"))
        .when(op == "d", F.col("values"))
        .alias("before"),
        F.when(op == "u", F.col("after_values")).when(op == "c", F.col("values")).alias("after"),
        (F.col("timestamp").cast("bigint") * F.lit(1000)).alias("ts_ms"),
        F.lit(None).cast("string").alias("transaction"),
    )


def label_table_key(events: DataFrame) -> DataFrame:
    """The table key of every change, one log position counted once.

    Changes are numbered from the event's row count, so no row image is shuffled.
    """
    counted = events.where(is_row_event()).select("log_pos", table_key().alias("table_key"), n_rows().alias("n")).distinct()
    return counted.where("n > 0").select(
        "log_pos", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("row_idx"), "table_key"
    )
