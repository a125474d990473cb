"""Continuous replication: landed change-log files in, committed destination snapshots out.

Each query reads the landing folder with the file stream source (declared schema; the files
taken are recorded in the checkpoint) and hands every micro-batch to a ``foreachBatch``
function that runs on the driver and only builds plans: executors filter, explode, shuffle by
primary key and write. The function commits destination version ``batch_id + 1`` and does
nothing when that version is already committed, so a micro-batch that is replayed after a
failure (written but not yet marked done in the checkpoint) is applied exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import is_row_event, table_key, table_key_is
from tidewater.operators import changes as C
from tidewater.operators import merge as M
from tidewater.operators import validation as V
from tidewater.plans import tables as TB
from tidewater.plans.replication import trips_spec
from tidewater.session import work_dir
from tidewater.sinks.inspect import tap
from tidewater.sinks.snapshot import SnapshotTable
from tidewater.sources import binlog as src
from tidewater.spec import SpecSet, TableSpec, load_specs


def run_available(writer, checkpoint: str) -> None:
    """Runs a stream over everything that has landed, then stops (restartable from ``checkpoint``)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


class SnapshotBatchSink:
    """``foreachBatch`` function: each micro-batch of events becomes one committed version.

    With ``versioned`` the destination stores each row's change position and delete markers,
    so files that land out of order or twice never overwrite newer changes; without it the
    micro-batches must arrive in log order (the plain convergent merge).
    """

    def __init__(self, dest: SnapshotTable, spec: TableSpec, versioned: bool):
        self.dest = dest
        self.spec = spec
        self.versioned = versioned

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if self.dest.is_committed(version):
            return
        start = self.dest.read(self.dest.latest_version(before=version))
        net = C.net_changes(batch, self.spec, split=True)
        if self.versioned:
            merged = M.merge_versioned(start, net, self.spec)
        else:
            merged = M.merge_convergent(start, net, self.spec)
        self.dest.write_version(merged, version)


def replicate_into(
    spark: SparkSession,
    landing: str,
    initial: DataFrame,
    spec: TableSpec,
    root: str,
    versioned: bool = True,
    pattern: str = src.LOG_FILE_PATTERN,
    max_files_per_trigger: int | None = None,
) -> SnapshotTable:
    """Runs (or resumes) continuous replication of one table from ``landing`` under ``root``."""
    schema = M.versioned_schema(spec) if versioned else spec.schema
    dest = SnapshotTable(spark, root, spec.destination, schema)
    dest.create_if_absent(M.as_versioned(initial, spec) if versioned else initial)
    stream = src.read_binlog_stream(spark, landing, pattern, max_files_per_trigger)
    events = tap(stream.where(is_row_event()).where(table_key_is(spec.table_key)), "change_stream")
    run_available(
        events.writeStream.foreachBatch(SnapshotBatchSink(dest, spec, versioned)),
        f"{root}/_checkpoints/{spec.destination}",
    )
    return dest


def replicate_stream(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """DRIVER_TRIPS kept by a restartable stream over the landed files, late files guarded.

    A second call with the same ``root`` applies the files that have landed since.
    """
    spec = trips_spec(spark, base_dir)
    root = root or work_dir(spark, "replicate-stream")
    dest = replicate_into(spark, base_dir, src.driver_trips(spark, base_dir), spec, root, versioned=True)
    return M.visible(dest.read(), spec)


def sink_parquet(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Trips replication into Parquet snapshots, one complete folder per micro-batch.

    The snapshots keep each row's change position, so that a late file can't undo newer changes.
    """
    spec = trips_spec(spark, base_dir)
    root = root or work_dir(spark, "sink-parquet")
    dest = replicate_into(spark, base_dir, src.driver_trips(spark, base_dir), spec, root, versioned=True)
    return M.visible(dest.read(), spec)


class AllTablesBatchSink:
    """``foreachBatch`` function for every configured table at once.

    The micro-batch's configured changes are written once, partitioned by table key; then
    each table spec validates its partition, writes the quarantine and the per-batch counts,
    and commits its destination version through the position guard.
    """

    def __init__(self, spark: SparkSession, specs: SpecSet, root: str):
        self.spark = spark
        self.specs = specs
        self.root = root

    def dest(self, spec: TableSpec) -> SnapshotTable:
        return SnapshotTable(self.spark, self.root, spec.destination, M.versioned_schema(spec))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        tag = f"b{batch_id:012d}"
        routed = TB.route(batch, self.specs, f"{self.root}/_routed/{tag}")
        counts = None
        for spec in self.specs:
            changes = routed.where(F.col("table_key") == spec.table_key)
            V.quarantine_rows(changes, spec).write.mode("overwrite").parquet(
                f"{self.root}/_quarantine/{spec.destination}/{tag}"
            )
            c = changes.agg(
                F.count(F.lit(1)).alias("changes"),
                F.count(F.when(~V.is_valid(F.col("image"), spec), 1)).alias("quarantined"),
            ).select(F.lit(spec.table_key).alias("table_key"), "changes", "quarantined")
            counts = c if counts is None else counts.unionByName(c)
            dest = self.dest(spec)
            version = batch_id + 1
            if not dest.is_committed(version):
                start = dest.read(dest.latest_version(before=version))
                net = TB.valid_net_changes(changes, spec)
                dest.write_version(M.merge_versioned(start, net, spec), version)
        counts.write.mode("overwrite").parquet(f"{self.root}/_counts/{tag}")


def replicate_all_tables_stream(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Every configured table kept from the mixed landed log by one restartable stream."""
    specs = load_specs(src.table_specs(spark, base_dir))
    root = root or work_dir(spark, "all-tables-stream")
    sink = AllTablesBatchSink(spark, specs, root)
    for spec in specs:
        initial = src.driver_trips(spark, base_dir) if spec.destination == "DRIVER_TRIPS" else None
        dest = sink.dest(spec)
        dest.create_if_absent(M.as_versioned(initial, spec) if initial is not None else None)
    keys = [s.table_key for s in specs]
    stream = src.read_binlog_stream(spark, base_dir)
    # Positions already seen live in the checkpoint's state, so a repeat in a later file is dropped.
    events = stream.where(is_row_event()).where(table_key().isin(*keys)).dropDuplicates(["log_pos"])
    run_available(events.writeStream.foreachBatch(sink), f"{root}/_checkpoints/all-tables")
    return stream_summary(spark, sink)


def stream_summary(spark: SparkSession, sink: AllTablesBatchSink) -> DataFrame:
    """Summed per-batch counts with each destination's live rows, one row per spec."""
    totals = spark.read.option("recursiveFileLookup", "true").schema(
        "table_key string, changes bigint, quarantined bigint"
    ).parquet(f"{sink.root}/_counts")
    per_key = totals.groupBy("table_key").agg(
        F.sum("changes").alias("changes"), F.sum("quarantined").alias("quarantined")
    )
    rows = None
    for spec in sink.specs:
        live = M.visible(sink.dest(spec).read(), spec)
        part = live.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(spec.destination).alias("destination"),
            F.lit(spec.table_key).alias("table_key"),
            F.col("rows").cast("bigint").alias("rows"),
        )
        rows = part if rows is None else rows.unionByName(part)
    return rows.join(per_key, on="table_key", how="left").select(
        "destination",
        "table_key",
        F.coalesce(F.col("changes"), F.lit(0)).cast("bigint").alias("changes"),
        F.coalesce(F.col("quarantined"), F.lit(0)).cast("bigint").alias("quarantined"),
        "rows",
    )


def replicate_with(
    events: DataFrame,
    batch_sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    table: str,
) -> None:
    """Replication with a user-supplied event source and a user-supplied batch sink.

    ``events`` is any streaming DataFrame with the change-log event schema; ``batch_sink`` receives each micro-batch's
    events of ``table`` and its id, exactly as ``foreachBatch`` delivers them.
    """
    filtered = events.where(is_row_event()).where(table_key_is(table))
    run_available(filtered.writeStream.foreachBatch(batch_sink), checkpoint)


def custom_connector(
    spark: SparkSession,
    base_dir: str,
    source: Callable[[SparkSession, str], DataFrame] = src.read_binlog_stream,
    root: str | None = None,
) -> DataFrame:
    """A replica of the trips kept by a user's event source and a user's batch function.

    ``source`` returns a streaming DataFrame of events. The batch function here is an example that
    maintains a guarded replica, so that events may arrive late or twice.
    """
    spec = trips_spec(spark, base_dir)
    root = root or work_dir(spark, "custom-connector")
    dest = SnapshotTable(spark, root, spec.destination, M.versioned_schema(spec))
    dest.create_if_absent(M.as_versioned(src.driver_trips(spark, base_dir), spec))

    def keep_replica(batch: DataFrame, batch_id: int) -> None:
        if not dest.is_committed(batch_id + 1):
            start = dest.read(dest.latest_version(before=batch_id + 1))
            dest.write_version(M.merge_versioned(start, C.net_changes(batch, spec, split=True), spec), batch_id + 1)

    replicate_with(source(spark, base_dir), keep_replica, f"{root}/_checkpoint", spec.table_key)
    return M.visible(dest.read(), spec)
