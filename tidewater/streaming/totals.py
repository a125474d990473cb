"""A table of totals per driver, kept in step with the source trips while the log streams in.

Each micro-batch brings the replica of the trips up to date and then corrects the totals: for every
trip that it touched, the row as it was is taken back and the row as it is now is added. A driver's latest
completion can't be corrected that way once the trip that had it is gone, so it is looked up again in the
replica, for such drivers only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.columns import is_row_event, table_key_is
from tidewater.operators import changes as C
from tidewater.operators import merge as M
from tidewater.plans.history import snapshot_as_destination
from tidewater.plans.replication import TRIPS_SPEC
from tidewater.session import work_dir
from tidewater.sinks.snapshot import SnapshotTable
from tidewater.sources import binlog as src
from tidewater.streaming.replication import run_available

TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("DRIVERID", T.StringType()),
        T.StructField("trips", T.LongType()),
        T.StructField("completed", T.LongType()),
        T.StructField("last_completed", T.TimestampNTZType()),
    ]
)


def totals_of(trips: DataFrame) -> DataFrame:
    """A full count; drivers that are NULL are a group of their own."""
    return trips.groupBy("DRIVERID").agg(
        F.count("*").alias("trips"), F.count("TIMECOMPLETED").alias("completed"), F.max("TIMECOMPLETED").alias("last_completed")
    )


def corrected(totals: DataFrame, before: DataFrame, after: DataFrame, trips: DataFrame) -> DataFrame:
    """``totals`` after the touched rows ``before`` have become ``after``; ``trips`` has all rows."""
    touched = before.withColumn("sign", F.lit(-1)).unionByName(after.withColumn("sign", F.lit(1)))
    time, sign = F.col("TIMECOMPLETED"), F.col("sign")
    moves = touched.groupBy("DRIVERID").agg(
        F.sum("sign").alias("d_trips"), F.sum(F.when(time.isNotNull(), sign).otherwise(0)).alias("d_completed"),
        F.max(F.when(sign == 1, time)).alias("gained"), F.max(F.when(sign == -1, time)).alias("lost"),
    ).withColumnRenamed("DRIVERID", "driver")
    # One side has no row for drivers that are new or untouched.
    joined = totals.join(moves, F.col("DRIVERID").eqNullSafe(F.col("driver")), "full")
    last = F.greatest("last_completed", "gained")
    joined = joined.select(
        F.coalesce("DRIVERID", "driver").alias("DRIVERID"),
        (F.coalesce("trips", F.lit(0)) + F.coalesce("d_trips", F.lit(0))).alias("trips"),
        (F.coalesce("completed", F.lit(0)) + F.coalesce("d_completed", F.lit(0))).alias("completed"),
        last.alias("last_completed"), F.coalesce((F.col("lost") == last) & ~F.col("gained").eqNullSafe(last), F.lit(False)).alias("is_lost"),
    ).where("trips > 0")
    # Reduced per driver before the join, so that no driver's trips meet in one task.
    again = trips.groupBy(F.col("DRIVERID").alias("driver")).agg(F.max("TIMECOMPLETED").alias("found"))
    found = joined.where("is_lost").join(again, F.col("DRIVERID").eqNullSafe(F.col("driver")), "left")
    names = TOTALS_SCHEMA.fieldNames()
    return joined.where("not is_lost").select(*names).union(found.select(*names[:3], "found"))


class DriverTotals:
    """``foreachBatch`` function that keeps the replica and the totals, a committed version each."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.trips = SnapshotTable(spark, root, "TRIPS", M.versioned_schema(TRIPS_SPEC))
        self.totals = SnapshotTable(spark, root, "DRIVER_TOTALS", TOTALS_SCHEMA)

    def start(self, trips: DataFrame) -> None:
        self.trips.create_if_absent(M.as_versioned(trips, TRIPS_SPEC))
        self.totals.create_if_absent(totals_of(trips))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if self.totals.is_committed(version):
            return
        old = self.trips.read(self.trips.latest_version(before=version))
        changes = C.net_changes(batch, TRIPS_SPEC)
        self.trips.write_version(M.merge_versioned(old, changes, TRIPS_SPEC), version)
        new, keys = self.trips.read(version), changes.select("TRIPID")
        touched = lambda rows: M.visible(rows, TRIPS_SPEC).join(keys, "TRIPID", "left_semi")
        totals = self.totals.read(self.totals.latest_version(before=version))
        self.totals.write_version(corrected(totals, touched(old), touched(new), M.visible(new, TRIPS_SPEC)), version)


def driver_totals_stream(
    spark: SparkSession, base_dir: str, root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Trips, completed trips and the latest completion of every driver that has a trip.

    Files may land in any order and more than once. A second call with the same ``root`` goes on
    with what has landed since.
    """
    root = root or work_dir(spark, "driver-totals")
    sink = DriverTotals(spark, root)
    sink.start(snapshot_as_destination(src.trips_snapshot(spark, base_dir)))
    events = src.read_binlog_stream(spark, base_dir, max_files_per_trigger=max_files_per_trigger)
    events = events.where(is_row_event()).where(table_key_is(TRIPS_SPEC.table_key))
    run_available(events.writeStream.foreachBatch(sink), f"{root}/_checkpoint")
    return sink.totals.read()
