"""Jobs over the change log itself: listing, repeat removal, fan-out, envelope, typing.

These are the building blocks of replication exposed one step at a time, so each step can be
inspected on the landed tables. Every job reads the whole log under ``base_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import changes as C
from tidewater.operators import events as E
from tidewater.plans.replication import TRIPS_KEY, TRIPS_SPEC, trips_spec
from tidewater.sources import binlog as src
from tidewater.spec import load_specs

PAYMENTS_KEY = "rides:payments"


def log_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed event as landed, with its number of row images."""
    return E.log_listing(src.binlog_checked(spark, base_dir))


def dedupe_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per log position: repeated deliveries of an event removed."""
    return E.dedupe_events(src.binlog(spark, base_dir))


def filter_row_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write, update and delete events only, all tables, one per log position."""
    return E.filter_row_events(src.binlog(spark, base_dir))


def flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per changed source row, with its position in the event and its three images."""
    return E.flatten(src.binlog(spark, base_dir)).select(
        "log_pos",
        "row_idx",
        "schema_name",
        "table_name",
        "kind",
        "values",
        "before_values",
        "after_values",
    )


def envelope(spark: SparkSession, base_dir: str) -> DataFrame:
    """Before/after change records with operation code and millisecond timestamp."""
    return E.envelope(E.flatten(src.binlog(spark, base_dir)))


def table_key_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each change labelled with the stream key of its source table."""
    return E.label_table_key(src.binlog(spark, base_dir))


def row_image(spark: SparkSession, base_dir: str) -> DataFrame:
    """Carrying image and primary-key text of each change of a configured table."""
    specs = load_specs(src.table_specs(spark, base_dir))
    return C.row_image(src.binlog(spark, base_dir), specs)


def project_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips changes fitted to the declared columns as text; fails on a missing column."""
    spec = trips_spec(spark, base_dir)
    ch = C.table_changes(src.binlog(spark, base_dir), spec.table_key, dedupe=True)
    return C.project_columns(ch, spec, keep=["log_pos", "row_idx", "op"])


def cast_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips changes with the declared destination types; invalid values fail the job."""
    spec = trips_spec(spark, base_dir)
    ch = C.table_changes(src.binlog(spark, base_dir), spec.table_key, dedupe=True)
    return C.cast_types(ch, spec, keep=["log_pos", "row_idx", "op"])


def null_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments changes as declared text columns with the table's null token made NULL."""
    spec = load_specs(src.table_specs(spark, base_dir)).by_key(PAYMENTS_KEY)
    ch = C.table_changes(src.binlog(spark, base_dir), spec.table_key, dedupe=True)
    return C.project_columns(ch, spec, apply_null_token=True, keep=["log_pos", "row_idx"])


def tag_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips changes tagged with the merge action and the is-update flag."""
    ch = C.table_changes(src.binlog(spark, base_dir), TRIPS_KEY, dedupe=True)
    key = C.typed_columns(TRIPS_SPEC, F.col("image"))[0]
    return ch.select("log_pos", "row_idx", "op", key).withColumns(C.action_tags()).select(
        "log_pos", "row_idx", "op", "TRIPID", "_action", "_is_update"
    )


def compact(spark: SparkSession, base_dir: str) -> DataFrame:
    """The trips log reduced to its last change per key, deletes kept as rows."""
    typed = C.typed_table_changes(src.binlog(spark, base_dir), TRIPS_SPEC, split=False)
    net = C.compact(typed, TRIPS_SPEC, order=["log_pos", "row_idx"])
    return net.select(
        "TRIPID", "op", "log_pos", "row_idx", "DRIVERID", "TIMECOMPLETED", "_action", "_is_update"
    )


def split_key_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips changes with key-changing updates split into a delete and an update."""
    ch = C.table_changes(src.binlog(spark, base_dir), TRIPS_KEY, dedupe=True)
    parts = C.split_key_changes(ch, TRIPS_SPEC)
    return parts.select("log_pos", "row_idx", "part", "op", *C.typed_columns(TRIPS_SPEC, F.col("image")))

