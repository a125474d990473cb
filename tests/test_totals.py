"""Totals per driver against a full count, over files in any order, repeats and restarts."""

import os
import shutil

import pyarrow.parquet as pq
import pytest

from tidewater.streaming import totals, totals_sql

from conftest import assert_same_rows, duckdb_rows, spark_rows
from test_streaming import land


def test_late_repeated_and_resumed_files(spark, data_dir, tmp_path):
    landing, pieces = land(data_dir, parts=4, order=[2, 0, 3])
    shutil.copy(os.path.join(data_dir, "trips_snapshot.parquet"), landing)
    root = str(tmp_path)
    first = totals.driver_totals_stream(spark, landing, root, max_files_per_trigger=1)
    assert first.count() > 0
    for name, piece in (("late", pieces[1]), ("repeated", pieces[0])):
        pq.write_table(piece, os.path.join(landing, f"binlog_events_{name}.parquet"))
    again = totals.driver_totals_stream(spark, landing, root)
    assert spark_rows(again) == duckdb_rows(totals_sql.DRIVER_TOTALS_SQL, data_dir)


def test_whole_table(spark, data_dir):
    assert_same_rows(totals.driver_totals_stream(spark, data_dir), totals_sql.DRIVER_TOTALS_SQL, data_dir)


T = lambda day: f"2026-03-{day:02d}"

CASES = {
    "the latest trip goes": ([("a", 1), ("a", 2), ("b", 5)], [("a", 2)], [], [("a", 1), ("b", 5)]),
    "it goes to another driver": ([("a", 1), ("a", 2)], [("a", 2)], [("b", 2)], [("a", 1), ("b", 2)]),
    "an equal one stays": ([("a", 2), ("a", 2)], [("a", 2)], [], [("a", 2)]),
    "the last trip goes": ([("a", 2)], [("a", 2)], [], []),
    "it is open again": ([(None, 2), (None, None)], [(None, 2)], [(None, None)], [(None, None), (None, None)]),
    "a later one comes": ([("a", 2), ("a", 1)], [("a", 2)], [("a", 9)], [("a", 9), ("a", 1)]),
}


@pytest.mark.parametrize("case", CASES)
def test_a_lost_maximum(spark, case):
    rows = lambda trips: spark.createDataFrame([(d, None if t is None else T(t)) for d, t in trips], "DRIVERID string, day string").selectExpr(
        "DRIVERID", "cast(day as timestamp_ntz) as TIMECOMPLETED"
    )
    trips, before, after, now = map(rows, CASES[case])
    assert spark_rows(totals.corrected(totals.totals_of(trips), before, after, now)) == spark_rows(totals.totals_of(now))
