"""Repair of a drifted destination: only the rows that differ from the source state change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.history import DESTINATION, source_state
from tidewater.plans.replication import TRIPS_SPEC
from tidewater.session import work_dir
from tidewater.sinks.snapshot import SnapshotTable
from tidewater.sources import binlog as src

VALUES = ("DRIVERID", "TIMECOMPLETED")


def repairs(target: DataFrame, truth: DataFrame) -> DataFrame:
    """The row changes that make ``target`` equal ``truth``, which holds each key once.

    ``insert`` adds a missing key, ``delete`` removes a key that the source lacks, ``replace`` leaves one
    right row of a key whose row differs or is held repeatedly. Rows with a NULL key are one ``delete``.
    ``target_rows`` counts the key's rows before the repair.
    """
    held = target.groupBy("TRIPID").agg(F.count(F.lit(1)).alias("target_rows"), F.min(F.struct(*VALUES)).alias("held"))
    right = truth.select("TRIPID", F.struct(*VALUES).alias("right"))
    action = (
        F.when(F.col("target_rows").isNull(), "insert")
        .when(F.col("right").isNull(), "delete")
        .when((F.col("target_rows") > 1) | ~F.col("held").eqNullSafe(F.col("right")), "replace")
    )
    found = right.join(held, "TRIPID", "full").withColumn("action", action).where("action is not null")
    return found.select("TRIPID", "action", *[f"right.{name}" for name in VALUES], F.coalesce("target_rows", F.lit(0)).alias("target_rows"))


def repaired(target: DataFrame, changes: DataFrame) -> DataFrame:
    """``target`` after the row changes that ``repairs`` lists."""
    same_key = target["TRIPID"].eqNullSafe(changes["TRIPID"])
    return target.join(changes, same_key, "left_anti").unionByName(changes.where("action <> 'delete'").select(*target.columns))


def repair_trips(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Repairs DRIVER_TRIPS and returns the changes made; fails if the repaired table still differs.

    The repaired table is committed as the next snapshot of the destination under ``root``, a new folder by
    default. The source state and the list of changes are written once, for the repair and the check.
    """
    folder = work_dir(spark, "repair")
    dest = SnapshotTable(spark, root or folder, DESTINATION, TRIPS_SPEC.schema)
    target = dest.read_or(src.driver_trips(spark, base_dir))
    source_state(spark, base_dir).write.parquet(f"{folder}/source-state")
    truth = spark.read.parquet(f"{folder}/source-state")
    repairs(target, truth).write.parquet(f"{folder}/changes")
    changes = spark.read.parquet(f"{folder}/changes")
    dest.write_version(repaired(target, changes), dest.next_version())
    left = repairs(dest.read(), truth).count()
    if left:
        raise RuntimeError(f"{DESTINATION} still differs from the source state in {left} keys after its repair")
    return changes
