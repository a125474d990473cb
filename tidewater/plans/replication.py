"""Replication jobs for one table: the log as a net change set, merged into the destination.

Every job here reads the landed tables under ``base_dir`` (``binlog_events``,
``driver_trips``, ``table_specs`` ...) and returns a DataFrame; nothing is collected.

Plan shape of ``replicate_trips``: one scan of the log with the table filter pushed into the
Parquet reader, explode and typing fused into one code-generated stage, one shuffle on the
primary key for last-change-wins (with map-side partial aggregation, so a key changed a
million times costs one row per map task), and one shuffle of the destination for the
anti-join. Repeated deliveries need no shuffle of their own: a repeat is the same change at
the same position, so it cannot change which change is last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import changes as C
from tidewater.operators import merge as M
from tidewater.operators.ordering import number_in_order
from tidewater.session import work_dir
from tidewater.sinks.snapshot import SnapshotTable
from tidewater.sources import binlog as src
from tidewater.spec import TableSpec, load_specs

# Changes per batch of the literal replay: a sink that buffers ten changes per table key.
LITERAL_BATCH_SIZE = 10

TRIPS_KEY = "rides:trips"

# Settings of the trips replica, for jobs that are not given the settings table.
TRIPS_SPEC = TableSpec(
    table_key=TRIPS_KEY,
    destination="DRIVER_TRIPS",
    key_columns=("TRIPID",),
    columns=(("TRIPID", "BIGINT"), ("DRIVERID", "VARCHAR"), ("TIMECOMPLETED", "TIMESTAMP")),
    null_token=None,
)


def trips_spec(spark: SparkSession, base_dir: str) -> TableSpec:
    return load_specs(src.table_specs(spark, base_dir)).by_key(TRIPS_KEY)


def replicate(events: DataFrame, target: DataFrame, spec: TableSpec) -> DataFrame:
    """Convergent replication: the target after every change of the table is applied."""
    net = C.net_changes(events, spec, split=True)
    return M.merge_convergent(target, net, spec)


def replicate_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """DRIVER_TRIPS after applying the whole trips log to the existing destination.

    The destination's newest committed snapshot is the starting state (the landed table while
    none exists); the result is committed as the next snapshot under the session's shared
    folder and returned read back from it.
    """
    spec = trips_spec(spark, base_dir)
    dest = SnapshotTable(spark, work_dir(spark, "replicate"), spec.destination, spec.schema)
    start = dest.read_or(src.driver_trips(spark, base_dir))
    version = dest.next_version()
    dest.write_version(replicate(src.binlog(spark, base_dir), start, spec), version)
    return dest.read(version)


def replicate_versioned(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips replication that stores each row's change position and keeps delete markers.

    The landed destination, with no positions, is the starting state; the log is applied
    through the position guard, so changes landing late or twice never overwrite newer ones. Markers are
    stored and hidden on read.
    """
    spec = TRIPS_SPEC
    dest = SnapshotTable(spark, work_dir(spark, "versioned"), spec.destination, M.versioned_schema(spec))
    start = dest.read_or(M.as_versioned(src.driver_trips(spark, base_dir), spec))
    net = C.net_changes(src.binlog(spark, base_dir), spec, split=True)
    version = dest.next_version()
    dest.write_version(M.merge_versioned(start, net, spec), version)
    return M.visible(dest.read(version), spec, with_positions=True)


def literal_batch_winners(events: DataFrame, spec: TableSpec, batch_size: int = LITERAL_BATCH_SIZE) -> DataFrame:
    """The trips changes cut into batches of ``batch_size`` in log order, last change per key per batch.

    Numbering uses range-cut running counts, so no single task sees the whole log. Each
    batch's staging set is the winners of that batch (NULL keys form one group, as a
    dictionary keyed by the key would).
    """
    ch = C.typed_table_changes(events, spec, dedupe=True, split=False).select(
        "log_pos", "row_idx", "op", *spec.column_names
    )
    # Numbering reads its input three times (range bounds, per-range counts, in-range
    # numbers); a reliable checkpoint in the shared folder computes the scan, repeat removal
    # and typing once and cuts the lineage, so a lost executor does not redo them.
    ch = ch.checkpoint(eager=True)
    numbered = number_in_order(ch, [], ["log_pos", "row_idx"], out="_seq")
    batched = numbered.withColumn("batch_no", F.floor(F.col("_seq") / F.lit(batch_size)).cast("bigint"))
    keys = list(spec.key_columns)
    w = batched.groupBy("batch_no", *keys).agg(
        F.max(F.struct("log_pos", "row_idx", "op", *spec.value_columns)).alias("_w")
    )
    return w.select(
        "batch_no", *keys, F.col("_w.op").alias("op"), *[F.col(f"_w.{c}").alias(c) for c in spec.value_columns]
    )


def replicate_literal(spark: SparkSession, base_dir: str) -> DataFrame:
    """The trips log replayed onto DRIVER_TRIPS through the literal merge, ten changes per batch."""
    spec = trips_spec(spark, base_dir)
    winners = literal_batch_winners(src.binlog(spark, base_dir), spec)
    return M.replay_literal(src.driver_trips(spark, base_dir), winners, spec)


def staging_rows(events: DataFrame, spec: TableSpec) -> DataFrame:
    """Net changes tagged for the merge: one row per key (the carrying image's key)."""
    net = C.net_changes(events, spec, split=False)
    return net.select(*spec.column_names, "_is_update", "_action")


def stage_changes(spark: SparkSession, base_dir: str, query_id: str = "stage", batch_id: int = 0, root: str | None = None) -> DataFrame:
    """Loads the whole trips log's net changes into a staging table for one query and batch.

    The staging folder under ``root`` is named by query and batch and replaced, not appended, when
    the batch repeats; the merge that reads it drops it afterwards.
    """
    spec = trips_spec(spark, base_dir)
    folder = f"{root or work_dir(spark, 'staging')}/{spec.destination}/{query_id}-{batch_id:012d}"
    rows = staging_rows(src.binlog(spark, base_dir), spec)
    rows.write.mode("overwrite").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def merge_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole trips log merged as one net change set; the destination converges."""
    net = C.net_changes(src.binlog(spark, base_dir), TRIPS_SPEC, split=True)
    return M.merge_convergent(src.driver_trips(spark, base_dir), net, TRIPS_SPEC)


def _literal_net(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.net_changes(src.binlog(spark, base_dir), TRIPS_SPEC, split=False)


def merge_trips_literal(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole trips log as one batch through the three literal merge clauses."""
    return M.merge_literal(src.driver_trips(spark, base_dir), _literal_net(spark, base_dir), TRIPS_SPEC)


def merge_trips_update_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.merge_update_rows(
        src.driver_trips(spark, base_dir), _literal_net(spark, base_dir), TRIPS_SPEC
    )


def merge_trips_delete_only(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.merge_delete_only(
        src.driver_trips(spark, base_dir), _literal_net(spark, base_dir), TRIPS_SPEC
    )


def merge_trips_insert_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.merge_insert_rows(
        src.driver_trips(spark, base_dir), _literal_net(spark, base_dir), TRIPS_SPEC
    )


def merge_trips_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    net = C.net_changes(src.binlog(spark, base_dir), TRIPS_SPEC, split=True)
    return M.merge_metrics(src.driver_trips(spark, base_dir), net, TRIPS_SPEC)


def mode_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys whose rows differ between the literal and the convergent merge, with row counts.

    Rows are compared as multisets per key: each side is reduced to (key, row, count), the
    two are full-outer-joined on the whole row, and keys with any mismatch are kept.
    """
    target = src.driver_trips(spark, base_dir)
    events = src.binlog(spark, base_dir)
    literal = M.merge_literal(target, C.net_changes(events, TRIPS_SPEC, split=False), TRIPS_SPEC)
    convergent = M.merge_convergent(
        target, C.net_changes(events, TRIPS_SPEC, split=True), TRIPS_SPEC
    )
    cols = TRIPS_SPEC.column_names

    def counted(df: DataFrame, name: str) -> DataFrame:
        return df.where(F.col("TRIPID").isNotNull()).groupBy(*cols).agg(F.count(F.lit(1)).alias(name))

    lit_c = counted(literal, "_l").select(*[F.col(c).alias(f"l_{c}") for c in cols], "_l")
    con_c = counted(convergent, "_c").select(*[F.col(c).alias(f"c_{c}") for c in cols], "_c")
    cond = [F.col(f"l_{c}").eqNullSafe(F.col(f"c_{c}")) for c in cols]
    both = lit_c.join(con_c, on=cond, how="full").select(
        F.coalesce(F.col("l_TRIPID"), F.col("c_TRIPID")).alias("TRIPID"),
        F.coalesce(F.col("_l"), F.lit(0)).alias("_l"),
        F.coalesce(F.col("_c"), F.lit(0)).alias("_c"),
    )
    per_key = both.groupBy("TRIPID").agg(
        F.sum("_l").alias("literal_rows"),
        F.sum("_c").alias("convergent_rows"),
        F.max((F.col("_l") != F.col("_c")).cast("int")).alias("_differs"),
    )
    return per_key.where(F.col("_differs") == 1).select(
        "TRIPID",
        F.col("literal_rows").cast("bigint"),
        F.col("convergent_rows").cast("bigint"),
    )
