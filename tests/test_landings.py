"""Streams over folders of part files, files that land late, clean logs, and resumed runs."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from conftest import spark_rows
from tidewater.plans import log_jobs, replication
from tidewater.sources import binlog as src
from tidewater.streaming import replication as streams


@pytest.fixture
def landing(small_dir, tmp_path):
    """The small tables without the change log."""
    for name in ("driver_trips", "table_specs", "trips_snapshot", "sink_offsets"):
        shutil.copy(os.path.join(small_dir, f"{name}.parquet"), tmp_path)
    return str(tmp_path)


def land(events, folder):
    events.coalesce(1).write.mode("append").parquet(f"{folder}/binlog_events.parquet")


@pytest.mark.parametrize("job", [streams.sink_parquet, streams.replicate_stream, streams.custom_connector])
def test_later_half_lands_first_and_the_run_resumes(spark, small_dir, landing, tmp_path_factory, job):
    events = src.binlog(spark, small_dir)
    middle = events.approxQuantile("log_pos", [0.5], 0.01)[0]
    root = str(tmp_path_factory.mktemp("root"))
    land(events.where(F.col("log_pos") >= middle), landing)
    job(spark, landing, root=root).count()
    land(events.where(F.col("log_pos") < middle), landing)
    want = spark_rows(replication.replicate_trips(spark, small_dir))
    assert spark_rows(job(spark, landing, root=root)) == want
    assert spark_rows(job(spark, landing, root=root)) == want


def test_a_repeated_staging_batch_replaces_its_folder(spark, small_dir, tmp_path):
    once = replication.stage_changes(spark, small_dir, root=str(tmp_path)).count()
    assert replication.stage_changes(spark, small_dir, root=str(tmp_path)).count() == once


def test_one_bad_file_among_several_fails_by_name(spark, small_dir, landing):
    events = src.binlog(spark, small_dir)
    land(events, landing)
    assert log_jobs.log_scan(spark, landing).count() == events.count()
    land(events.drop("server_id"), landing)
    with pytest.raises(ValueError, match=r"part-.*missing or different \[\('server_id', 'int'\)\]"):
        log_jobs.log_scan(spark, landing)
