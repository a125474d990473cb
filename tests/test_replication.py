"""Single-table replication jobs against their reference SQL at sf0.01."""

import pytest

from tidewater.plans import replication as R
from tidewater.plans import replication_sql as S

from conftest import assert_same_rows

CASES = [
    (R.replicate_trips, S.REPLICATE_TRIPS_SQL),
    (R.merge_trips, S.REPLICATE_TRIPS_SQL),
    (R.merge_trips_literal, S.MERGE_TRIPS_LITERAL_SQL),
    (R.merge_trips_update_rows, S.MERGE_TRIPS_UPDATE_ROWS_SQL),
    (R.merge_trips_delete_only, S.MERGE_TRIPS_DELETE_ONLY_SQL),
    (R.merge_trips_insert_rows, S.MERGE_TRIPS_INSERT_ROWS_SQL),
    (R.merge_trips_metrics, S.MERGE_TRIPS_METRICS_SQL),
    (R.mode_diff, S.MODE_DIFF_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, job, sql):
    assert_same_rows(job(spark, data_dir), sql, data_dir)
