"""Streaming jobs over a landing folder of several files: order, restarts, repeats."""

import glob
import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tidewater.operators import merge as M
from tidewater.plans import replication_sql as RS
from tidewater.plans.replication import TRIPS_SPEC
from tidewater.sinks.snapshot import SnapshotTable
from tidewater.sources import binlog as src
from tidewater.streaming import replication as SR

from conftest import duckdb_rows, spark_rows


def land(data_dir, parts=4, order=None, extra=None):
    """Splits the landed log into ``parts`` files by position and lands them in ``order``.

    Files get increasing modification times in landing order, which is the order the file
    source takes them. ``extra`` is a list of (name, table) landed last.
    """
    table = pq.read_table(os.path.join(data_dir, "binlog_events.parquet"))
    pos = table.column("log_pos")
    cuts = [pc.quantile(pos, q=i / parts)[0].as_py() for i in range(parts + 1)]
    pieces = []
    for i in range(parts):
        lo, hi = cuts[i], cuts[i + 1]
        mask = pc.and_(pc.greater_equal(pos, lo), pc.less(pos, hi) if i < parts - 1 else pc.less_equal(pos, hi))
        pieces.append(table.filter(mask))
    folder = tempfile.mkdtemp(prefix="landing-")
    order = order or list(range(parts))
    files = [(f"binlog_events_{k:03d}.parquet", pieces[i]) for k, i in enumerate(order)] + (extra or [])
    for t, (name, piece) in enumerate(files):
        path = os.path.join(folder, name)
        pq.write_table(piece, path)
        os.utime(path, (1_700_000_000 + t, 1_700_000_000 + t))
    return folder, pieces


def expected_trips(data_dir):
    return duckdb_rows(RS.REPLICATE_TRIPS_SQL, data_dir)


def test_versioned_stream_handles_files_out_of_order(spark, data_dir):
    landing, _ = land(data_dir, order=[3, 1, 0, 2])
    root = tempfile.mkdtemp(prefix="dest-")
    dest = SR.replicate_into(
        spark, landing, src.driver_trips(spark, data_dir), TRIPS_SPEC, root, versioned=True, max_files_per_trigger=1
    )
    assert dest.latest_version() == 4
    assert spark_rows(M.visible(dest.read(), TRIPS_SPEC)) == expected_trips(data_dir)


def test_parquet_sink_restart_and_repeated_batch(spark, data_dir):
    landing, pieces = land(data_dir, parts=2)
    # First run sees only the first file; the second file lands after the stop.
    os.rename(os.path.join(landing, "binlog_events_001.parquet"), os.path.join(landing, "held.tmp"))
    root = tempfile.mkdtemp(prefix="dest-")
    initial = src.driver_trips(spark, data_dir)
    dest = SR.replicate_into(spark, landing, initial, TRIPS_SPEC, root, versioned=False, max_files_per_trigger=1)
    assert dest.latest_version() == 1
    os.rename(os.path.join(landing, "held.tmp"), os.path.join(landing, "binlog_events_001.parquet"))
    os.utime(os.path.join(landing, "binlog_events_001.parquet"), (1_800_000_000, 1_800_000_000))
    dest = SR.replicate_into(spark, landing, initial, TRIPS_SPEC, root, versioned=False, max_files_per_trigger=1)
    assert dest.latest_version() == 2
    assert spark_rows(dest.read()) == expected_trips(data_dir)
    # Replaying the last micro-batch (as after a failure before the checkpoint commit) is a no-op.
    sink = SR.SnapshotBatchSink(dest, TRIPS_SPEC, versioned=False)
    sink(spark.read.parquet(os.path.join(landing, "binlog_events_001.parquet")), 1)
    assert dest.latest_version() == 2
    assert spark_rows(dest.read()) == expected_trips(data_dir)


def test_uncommitted_folder_is_ignored_and_rewritten(spark):
    root = tempfile.mkdtemp(prefix="dest-")
    t = SnapshotTable(spark, root, "T", TRIPS_SPEC.schema)
    t.create_if_absent(spark.createDataFrame([(1, "a", None)], TRIPS_SPEC.schema))
    # A writer that died mid-write leaves a folder without a commit marker.
    spark.createDataFrame([(9, "partial", None)], TRIPS_SPEC.schema).write.parquet(t.version_path(1))
    assert t.latest_version() == 0
    assert [r["TRIPID"] for r in t.read().collect()] == [1]
    t.write_version(spark.createDataFrame([(2, "b", None)], TRIPS_SPEC.schema), 1)
    assert [r["TRIPID"] for r in t.read().collect()] == [2]


def test_batch_tap_counts_without_changing_rows(spark, data_dir):
    from tidewater.sinks.inspect import tap_batch

    events = src.binlog(spark, data_dir).where(F.col("kind").isin("write", "update", "delete"))
    tapped, obs = tap_batch(events, "change_stream")
    assert tapped.count() == events.count()
    want = duckdb_rows(
        "SELECT count(*), sum(len(rows)) FROM binlog_events WHERE kind IN ('write','update','delete')", data_dir
    )[0]
    assert (obs.get["items"], obs.get["changes"]) == want
