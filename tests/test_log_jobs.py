"""Change-log jobs against their reference SQL at sf0.01."""

import pytest
from pyspark.sql import functions as F

from tidewater.operators import changes as C
from tidewater.operators import events as E
from tidewater.plans import log_jobs as J
from tidewater.plans import log_jobs_sql as S
from tidewater.sources.binlog import BINLOG_SCHEMA
from tidewater.spec import SpecSet, TableSpec

from conftest import assert_same_rows

CASES = [
    (J.log_scan, S.LOG_SCAN_SQL),
    (J.dedupe_events, S.DEDUPE_EVENTS_SQL),
    (J.filter_row_events, S.FILTER_ROW_EVENTS_SQL),
    (J.flatten, S.FLATTEN_SQL),
    (J.envelope, S.ENVELOPE_SQL),
    (J.table_key_labels, S.TABLE_KEY_SQL),
    (J.row_image, S.ROW_IMAGE_SQL),
    (J.project_schema, S.PROJECT_SCHEMA_SQL),
    (J.cast_types, S.CAST_TYPES_SQL),
    (J.null_values, S.NULL_VALUES_SQL),
    (J.tag_actions, S.TAG_ACTIONS_SQL),
    (J.compact, S.COMPACT_SQL),
    (J.split_key_changes, S.SPLIT_KEY_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, job, sql):
    assert_same_rows(job(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("job", [J.envelope, J.flatten, J.row_image], ids=lambda job: job.__name__)
def test_images_are_sorted_once(spark, data_dir, job):
    plan = job(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [log_pos") == 1


@pytest.fixture
def long_log(spark, monkeypatch):
    """3,000 made-up writes, delivered twice, where a part should hold about 100 events."""
    monkeypatch.setattr(E, "EVENTS_PER_PART", 200, raising=False)  # repeats are counted too
    image = {"values": {"K": "1"}, "before_values": None, "after_values": None}
    events = [(pos, 1, "f", "s", "t", "write", 0, None, None, [image]) for pos in range(3000)]
    return spark.createDataFrame(events * 2, BINLOG_SCHEMA)


def most_in_a_part(changes):
    parts = changes.groupBy(F.spark_partition_id().alias("part")).count().collect()
    assert sum(r["count"] for r in parts) == 3000
    return max(r["count"] for r in parts)


def test_flattened_parts_stay_small_in_a_long_log(long_log):
    assert most_in_a_part(E.flatten(long_log)) < 200


def test_row_images_stay_in_small_parts_in_a_long_log(long_log):
    specs = SpecSet([TableSpec("s:t", "T", ("K",), (("K", "BIGINT"),))])
    assert most_in_a_part(C.row_image(long_log, specs)) < 200
