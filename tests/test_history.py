"""Trips jobs over positions and history, against reference SQL or a brute-force replay."""

import pytest
from pyspark.sql import functions as F

from tidewater.operators import changes as C
from tidewater.operators import merge as M
from tidewater.plans import history as H
from tidewater.plans import history_sql as S
from tidewater.plans import replication as R
from tidewater.sources import binlog as src

from conftest import assert_same_rows, duckdb_rows, rows_of, spark_rows

CASES = [
    (H.resume_from_offsets, S.RESUME_FROM_OFFSETS_SQL),
    (H.seed_and_replicate, S.SEED_AND_REPLICATE_SQL),
    (H.point_in_time, S.POINT_IN_TIME_SQL),
    (H.reconcile, S.RECONCILE_SQL),
    (H.log_consistency, S.LOG_CONSISTENCY_SQL),
    (H.history_versions, S.HISTORY_VERSIONS_SQL),
    (R.replicate_versioned, S.REPLICATE_VERSIONED_SQL),
    (R.stage_changes, S.STAGE_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, job, sql):
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def _ordered_trips_changes(base_dir):
    from tidewater.plans.replication_sql import TRIPS_CHANGES_CTE

    return duckdb_rows(
        f"WITH {TRIPS_CHANGES_CTE} SELECT log_pos, row_idx, op, TRIPID, DRIVERID, TIMECOMPLETED "
        "FROM trips_unsplit",
        base_dir,
    )


def test_literal_replay_equals_batch_by_batch_simulation(spark, data_dir):
    changes = sorted(_ordered_trips_changes(data_dir), key=lambda r: (r[0], r[1]))
    table = [list(r) for r in duckdb_rows("SELECT * FROM driver_trips", data_dir)]
    for start in range(0, len(changes), 10):
        batch: dict = {}
        for _, _, op, key, drv, ts in changes[start : start + 10]:
            batch[key] = (op, drv, ts)
        for key, (op, drv, ts) in batch.items():
            hits = [r for r in table if key is not None and r[0] == key]
            if op == "u" and hits:
                for r in hits:
                    r[1], r[2] = drv, ts
            elif op == "d":
                table = [r for r in table if not (key is not None and r[0] == key)]
            elif not hits:
                table.append([key, drv, ts])
    want = rows_of(table)
    got = spark_rows(R.replicate_literal(spark, data_dir))
    assert len(got) == len(want)
    assert got == want


def test_versioned_merge_ignores_arrival_order(spark, data_dir):
    """Applying the log in reversed file halves, and one half twice, gives the in-order result."""
    events = src.binlog(spark, data_dir)
    mid = events.agg(F.expr("percentile_approx(log_pos, 0.5)")).first()[0]
    late, early = events.where(F.col("log_pos") > mid), events.where(F.col("log_pos") <= mid)
    spec = R.TRIPS_SPEC
    state = M.as_versioned(src.driver_trips(spark, data_dir), spec)
    for part in (late, early, late):
        state = M.merge_versioned(state, C.net_changes(part, spec), spec)
    got = spark_rows(M.visible(state, spec, with_positions=True))
    want = duckdb_rows(S.REPLICATE_VERSIONED_SQL, data_dir)
    assert got == want
