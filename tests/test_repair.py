"""Repair of a drifted DRIVER_TRIPS."""

from tidewater.plans import repair, repair_sql
from tidewater.sources import binlog as src

from conftest import assert_same_rows


def test_only_differing_keys_change(spark):
    rows = lambda *keys: spark.createDataFrame([(key, driver, None) for key, driver in keys], src.DRIVER_TRIPS_SCHEMA)
    truth = rows((1, "a"), (2, "b"), (3, None), (4, "d"), (5, "e"))
    target = rows((1, "a"), (2, "x"), (3, None), (4, "d"), (4, "d"), (6, "f"), (None, "g"), (None, "h"))
    changes = repair.repairs(target, truth)
    assert {(row.TRIPID, row.action, row.DRIVERID, row.target_rows) for row in changes.collect()} == {
        (2, "replace", "b", 1), (4, "replace", "d", 2), (5, "insert", "e", 0), (6, "delete", None, 1), (None, "delete", None, 2),
    }
    after = repair.repaired(target, changes)
    assert sorted(after.collect()) == sorted(truth.collect())
    assert repair.repairs(after, truth).isEmpty()


def test_a_second_repair_finds_nothing(spark, data_dir, tmp_path):
    assert_same_rows(repair.repair_trips(spark, data_dir, str(tmp_path)), repair_sql.REPAIR_SQL, data_dir)
    assert repair.repair_trips(spark, data_dir, str(tmp_path)).isEmpty()
