"""Landed change-log files and the replica tables, read with declared schemas.

The change log arrives as files of row events (one row per event, in landing order). Every
reader passes an explicit schema, so nothing is inferred, and a file whose schema does not
match fails the read instead of silently producing NULL columns.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

IMAGE = T.MapType(T.StringType(), T.StringType(), True)

ROW_IMAGES = T.StructType(
    [
        T.StructField("values", IMAGE),
        T.StructField("before_values", IMAGE),
        T.StructField("after_values", IMAGE),
    ]
)

BINLOG_SCHEMA = T.StructType(
    [
        T.StructField("log_pos", T.LongType()),
        T.StructField("server_id", T.IntegerType()),
        T.StructField("log_file", T.StringType()),
        T.StructField("schema_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("xid", T.LongType()),
        T.StructField("statement", T.StringType()),
        T.StructField("rows", T.ArrayType(ROW_IMAGES)),
    ]
)

DRIVER_TRIPS_SCHEMA = T.StructType(
    [
        T.StructField("TRIPID", T.LongType()),
        T.StructField("DRIVERID", T.StringType()),
        T.StructField("TIMECOMPLETED", T.TimestampNTZType()),
    ]
)

TRIPS_SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("TRIPID", T.LongType()),
        T.StructField("DRIVERID", T.IntegerType()),
        T.StructField("TIMECOMPLETED", T.TimestampNTZType()),
        T.StructField("server_id", T.IntegerType()),
        T.StructField("snapshot_pos", T.LongType()),
    ]
)

SINK_OFFSETS_SCHEMA = T.StructType(
    [
        T.StructField("destination", T.StringType()),
        T.StructField("server_id", T.IntegerType()),
        T.StructField("committed_log_pos", T.LongType()),
        T.StructField("committed_at", T.TimestampNTZType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def _table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_binlog(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of landed change-log files with the declared event schema."""
    return spark.read.schema(BINLOG_SCHEMA).parquet(path)


# File-name pattern of landed change-log files inside a landing folder.
LOG_FILE_PATTERN = "binlog_events*.parquet"


def read_binlog_stream(
    spark: SparkSession,
    folder: str,
    pattern: str = LOG_FILE_PATTERN,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of a landing folder, new change-log files picked up as they land.

    Only files and folders of part files whose names match ``pattern`` are taken. The file source
    records the files it has taken in the query's checkpoint, so a restart neither skips nor
    re-reads a file.
    """
    reader = spark.readStream.schema(BINLOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def check_landed_schema(spark: SparkSession, path: str, declared: T.StructType) -> None:
    """Fails when any landed file's own schema differs from the declared one, naming file and columns.

    Reads only Parquet footers, those of several files at once. Column names must match exactly; types
    must be equal, with nullability ignored.
    """
    columns = lambda schema: {(f.name, f.dataType.simpleString()) for f in schema.fields}
    want = columns(declared)

    def check(file: str) -> None:
        got = columns(spark.read.parquet(file).schema)
        if got != want:
            raise ValueError(
                f"landed file {file} does not match the declared schema: "
                f"missing or different {sorted(want - got)}, unexpected {sorted(got - want)}"
            )

    with ThreadPoolExecutor(16) as pool:
        list(pool.map(check, spark.read.schema(declared).parquet(path).inputFiles()))


def binlog_checked(spark: SparkSession, base_dir: str) -> DataFrame:
    """The change log read with its declared schema after checking the files carry it."""
    path = _table_path(base_dir, "binlog_events")
    check_landed_schema(spark, path, BINLOG_SCHEMA)
    return read_binlog(spark, path)


def binlog(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_binlog(spark, _table_path(base_dir, "binlog_events"))


def driver_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.schema(DRIVER_TRIPS_SCHEMA).parquet(_table_path(base_dir, "driver_trips"))


def trips_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.schema(TRIPS_SNAPSHOT_SCHEMA).parquet(
        _table_path(base_dir, "trips_snapshot")
    )


def sink_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.schema(SINK_OFFSETS_SCHEMA).parquet(_table_path(base_dir, "sink_offsets"))


def table_specs(spark: SparkSession, base_dir: str) -> DataFrame:
    from tidewater.spec import specs_schema

    return spark.read.schema(specs_schema()).parquet(_table_path(base_dir, "table_specs"))
