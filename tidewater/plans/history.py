"""Trips jobs that combine the log with positions: resume, seed, point in time, audit, history.

Positions per server (committed offsets, snapshot positions) are one row per server, so the
joins that attach them to events carry a table whose size grows with the number of servers,
not with the data. Questions about the previous or next change of the same key use range-cut
running aggregates (``tidewater.operators.ordering``), so a key changed millions of times is
spread over many tasks instead of one window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import is_row_event, strict_typed_value, table_key_is
from tidewater.operators import changes as C
from tidewater.operators import merge as M
from tidewater.operators.ordering import running
from tidewater.plans.replication import TRIPS_KEY, TRIPS_SPEC, trips_spec
from tidewater.session import work_dir
from tidewater.sinks.snapshot import SnapshotTable
from tidewater.sources import binlog as src

DESTINATION = "DRIVER_TRIPS"

# Default moment for the point-in-time rebuild: 2026-03-06 00:00:00 UTC, in epoch seconds.
POINT_IN_TIME_CUTOFF = 1772755200


def snapshot_as_destination(snapshot: DataFrame) -> DataFrame:
    """Source snapshot rows in destination form: DRIVERID as decimal text."""
    return snapshot.select(
        "TRIPID", F.col("DRIVERID").cast("string").alias("DRIVERID"), "TIMECOMPLETED"
    )


def trips_events(events: DataFrame) -> DataFrame:
    return events.where(is_row_event()).where(table_key_is(TRIPS_KEY))


def apply_log(target: DataFrame, events: DataFrame) -> DataFrame:
    """Convergent result of the trips changes in ``events`` applied to ``target``."""
    return M.merge_convergent(target, C.net_changes(events, TRIPS_SPEC, split=True), TRIPS_SPEC)


def committed_offsets(spark: SparkSession, base_dir: str, destination: str = DESTINATION) -> DataFrame:
    """Committed log position per server for one destination (one row per server)."""
    return (
        src.sink_offsets(spark, base_dir)
        .where(F.col("destination") == destination)
        .groupBy("server_id")
        .agg(F.max("committed_log_pos").alias("committed_log_pos"))
    )


def after_offsets(events: DataFrame, offsets: DataFrame) -> DataFrame:
    """Events past their server's committed position; servers without one keep everything."""
    return events.join(offsets, on="server_id", how="left").where(
        F.col("committed_log_pos").isNull() | (F.col("log_pos") > F.col("committed_log_pos"))
    ).drop("committed_log_pos")


def resume_from_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """DRIVER_TRIPS after applying only the changes past the committed positions.

    The new version is committed first, then the new positions (the highest applied trips
    event per server, or the old position where nothing new came) are written beside it.
    """
    offsets = committed_offsets(spark, base_dir)
    pending = after_offsets(trips_events(src.binlog(spark, base_dir)), offsets)
    root = work_dir(spark, "resume")
    dest = SnapshotTable(spark, root, DESTINATION, TRIPS_SPEC.schema)
    version = dest.next_version()
    dest.write_version(apply_log(dest.read_or(src.driver_trips(spark, base_dir)), pending), version)
    reached = pending.groupBy("server_id").agg(F.max("log_pos").alias("reached"))
    new_offsets = offsets.join(reached, on="server_id", how="full").select(
        F.lit(DESTINATION).alias("destination"),
        "server_id",
        F.greatest(F.col("committed_log_pos"), F.col("reached")).alias("committed_log_pos"),
        F.lit(version).cast("bigint").alias("version"),
    )
    new_offsets.write.mode("overwrite").parquet(f"{root}/_offsets/v{version:012d}")
    return dest.read(version)


def seed_and_replicate(spark: SparkSession, base_dir: str) -> DataFrame:
    """A fresh replica: the source snapshot as version 0, the log after it as version 1."""
    trips_spec(spark, base_dir)
    snap = src.trips_snapshot(spark, base_dir)
    # One row per source server, so always small enough to send to every task.
    starts = snap.groupBy("server_id").agg(F.max("snapshot_pos").alias("snapshot_pos"))
    events = trips_events(src.binlog(spark, base_dir)).join(F.broadcast(starts), on="server_id", how="left")
    after = events.where(F.col("snapshot_pos").isNull() | (F.col("log_pos") > F.col("snapshot_pos")))
    root = work_dir(spark, "seed")
    dest = SnapshotTable(spark, root, DESTINATION, TRIPS_SPEC.schema)
    dest.create_if_absent(snapshot_as_destination(snap))
    dest.write_version(apply_log(dest.read(0), after.drop("snapshot_pos")), 1)
    return dest.read(1)


def point_in_time(spark: SparkSession, base_dir: str, cutoff: int = POINT_IN_TIME_CUTOFF) -> DataFrame:
    """The source trips table as of ``cutoff``: snapshot plus every change stamped before it."""
    snap = snapshot_as_destination(src.trips_snapshot(spark, base_dir))
    before = trips_events(src.binlog(spark, base_dir)).where(F.col("timestamp") < F.lit(cutoff))
    return apply_log(snap, before)


def source_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """The source trips at the positions that DRIVER_TRIPS has committed: snapshot plus log up to there."""
    offsets = committed_offsets(spark, base_dir)
    events = trips_events(src.binlog(spark, base_dir)).join(offsets, on="server_id", how="left")
    upto = events.where(
        F.col("committed_log_pos").isNull() | (F.col("log_pos") <= F.col("committed_log_pos"))
    ).drop("committed_log_pos")
    return apply_log(snapshot_as_destination(src.trips_snapshot(spark, base_dir)), upto)


def reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys where DRIVER_TRIPS differs from the source state at its committed positions."""
    truth = source_state(spark, base_dir)
    target = src.driver_trips(spark, base_dir)
    held = target.where(F.col("TRIPID").isNotNull()).groupBy("TRIPID").agg(
        F.count(F.lit(1)).alias("target_rows"),
        F.min(F.struct("DRIVERID", "TIMECOMPLETED")).alias("_t"),
    )
    t = truth.select("TRIPID", F.struct("DRIVERID", "TIMECOMPLETED").alias("_s"), F.lit(True).alias("_in_s"))
    both = t.join(held, on="TRIPID", how="full")
    status = (
        F.when(F.col("target_rows").isNull(), F.lit("missing"))
        .when(F.col("_in_s").isNull(), F.lit("extra"))
        .when(F.col("target_rows") > 1, F.lit("repeated"))
        .when(~F.col("_s").eqNullSafe(F.col("_t")), F.lit("differs"))
    )
    keyed = both.select(
        "TRIPID", status.alias("status"), F.coalesce(F.col("target_rows"), F.lit(0)).alias("target_rows")
    ).where(F.col("status").isNotNull())
    null_keys = (
        target.where(F.col("TRIPID").isNull())
        .agg(F.count(F.lit(1)).alias("target_rows"))
        .where(F.col("target_rows") > 0)
        .select(F.lit(None).cast("bigint").alias("TRIPID"), F.lit("null_key").alias("status"), "target_rows")
    )
    return keyed.unionByName(null_keys).select(
        "TRIPID", "status", F.col("target_rows").cast("bigint").alias("target_rows")
    )


def _key(image: str) -> Column:
    return strict_typed_value(F.col(image).getItem("TRIPID"), TRIPS_SPEC.spark_type("TRIPID"), "TRIPID")


def key_touches(events: DataFrame) -> DataFrame:
    """Every (key, position) a trips change touches, with the liveness it leaves behind.

    A write makes its key live, a delete makes it not live, and an update makes its before key
    not live and its after key live (one touch, leaving it live, when the key is unchanged).
    ``sub`` orders the two touches of a key-changing update.
    """
    ch = C.table_changes(events, TRIPS_KEY, dedupe=False)

    def touch(sub: int, image: str, live, checks) -> Column:
        return F.struct(
            F.lit(sub).alias("sub"),
            _key(image).alias("TRIPID"),
            F.lit(live).alias("live") if isinstance(live, bool) else live.alias("live"),
            F.lit(checks).alias("checks"),
        )

    touches = F.when(
        F.col("op") == "u",
        F.when(
            _key("before_values").eqNullSafe(_key("after_values")),
            F.array(touch(1, "after_values", True, True)),
        ).otherwise(
            F.array(touch(0, "before_values", False, True), touch(1, "after_values", True, False))
        ),
    ).otherwise(F.array(touch(1, "values", F.col("op") == "c", True)))
    return ch.select("log_pos", "row_idx", "op", F.inline(touches)).where(F.col("TRIPID").isNotNull())


def log_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes that find their key in the wrong state when the log is replayed on the snapshot."""
    touches = key_touches(src.binlog(spark, base_dir)).dropDuplicates(["log_pos", "row_idx", "sub"])
    prior = running(
        touches,
        ["TRIPID"],
        ["log_pos", "row_idx", "sub"],
        F.struct("log_pos", "row_idx", "sub", "live"),
        "max",
        "_prev",
    )
    snap_keys = src.trips_snapshot(spark, base_dir).select("TRIPID").withColumn("_in_snap", F.lit(True))
    with_state = prior.join(snap_keys, on="TRIPID", how="left").withColumn(
        "_live_before",
        F.when(F.col("_prev").isNotNull(), F.col("_prev.live")).otherwise(F.col("_in_snap").isNotNull()),
    )
    # The checked touch: a write's key, a delete's key, an update's before key.
    checked = with_state.where(F.col("checks"))
    issue = (
        F.when((F.col("op") == "c") & F.col("_live_before"), F.lit("create_on_live"))
        .when((F.col("op") == "u") & ~F.col("_live_before"), F.lit("update_on_missing"))
        .when((F.col("op") == "d") & ~F.col("_live_before"), F.lit("delete_on_missing"))
    )
    return checked.select(
        "log_pos", F.col("row_idx").cast("int").alias("row_idx"), "TRIPID", "op", issue.alias("issue")
    ).where(F.col("issue").isNotNull())


def history_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of every trip, from the snapshot and the log, with where it began and ended.

    Versions start at snapshot rows (position ``(snapshot_pos, -1)``) and at each write or
    update image. A version ends at the next touch of its key (write, update to or from it,
    delete). "Next touch" is a running maximum over the negated position, so it is computed
    by range-cut aggregates rather than one window per key.
    """
    ch = C.table_changes(src.binlog(spark, base_dir), TRIPS_KEY, dedupe=False)
    starts = ch.where(F.col("op").isin("c", "u")).select(
        "log_pos",
        F.col("row_idx").cast("int").alias("row_idx"),
        *C.typed_columns(TRIPS_SPEC, F.col("image")),
    )
    snap = src.trips_snapshot(spark, base_dir).select(
        "TRIPID",
        F.col("snapshot_pos").alias("log_pos"),
        F.lit(-1).alias("row_idx"),
        F.col("DRIVERID").cast("string").alias("DRIVERID"),
        "TIMECOMPLETED",
    )
    versions = starts.where(F.col("TRIPID").isNotNull()).unionByName(snap).dropDuplicates(
        ["TRIPID", "log_pos", "row_idx"]
    )
    touches = key_touches(src.binlog(spark, base_dir)).select("TRIPID", "log_pos", "row_idx")
    marks = touches.select(
        "TRIPID", "log_pos", F.col("row_idx").cast("int").alias("row_idx"), F.lit(False).alias("_start")
    ).unionByName(
        versions.select("TRIPID", "log_pos", "row_idx", F.lit(True).alias("_start"))
    ).dropDuplicates(["TRIPID", "log_pos", "row_idx"])
    neg = marks.select(
        "TRIPID",
        (-F.col("log_pos")).alias("_nlog"),
        (-F.col("row_idx")).alias("_nrow"),
        "log_pos",
        "row_idx",
    )
    nxt = running(
        neg, ["TRIPID"], ["_nlog", "_nrow"], F.struct(F.col("_nlog"), F.col("_nrow")), "max", "_next"
    ).select("TRIPID", "log_pos", "row_idx", "_next")
    return versions.join(nxt, on=["TRIPID", "log_pos", "row_idx"], how="left").select(
        "TRIPID",
        F.col("log_pos").alias("from_log_pos"),
        F.col("row_idx").cast("int").alias("from_row_idx"),
        "DRIVERID",
        "TIMECOMPLETED",
        (-F.col("_next._nlog")).alias("to_log_pos"),
        (-F.col("_next._nrow")).cast("int").alias("to_row_idx"),
    )
