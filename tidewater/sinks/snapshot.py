"""Destinations stored as immutable Parquet snapshots, one folder per version.

Parquet has no ``MERGE`` and no transactions, so a destination is a sequence of complete
snapshots under ``<root>/<name>/``:

* ``v<version>/`` holds one full snapshot, written by Spark's Parquet writer (which ends
  with ``_SUCCESS``);
* ``_commits/c<version>/`` holds a one-row marker written *after* the snapshot is complete.

A version counts only once its marker exists, so a reader never sees a half-written folder,
and a writer that dies mid-write leaves an uncommitted folder that the next attempt simply
overwrites. Markers are written with ``errorifexists``, so two writers racing for one version
cannot both commit it. Versions are numbered by micro-batch id (``batch_id + 1``; version 0 is
the starting state), which makes a repeated micro-batch a no-op once committed.

Each version is a full rewrite of the destination. That is the price of plain Parquet; very
large destinations belong on a table format or database that merges in place.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("path", T.StringType()),
    ]
)


class SnapshotTable:
    """One destination table as committed Parquet versions under ``root/name``."""

    def __init__(self, spark: SparkSession, root: str, name: str, schema: T.StructType):
        self.spark = spark
        self.name = name
        self.schema = schema
        self.base = f"{root.rstrip('/')}/{name}"

    def version_path(self, version: int) -> str:
        return f"{self.base}/v{version:012d}"

    @property
    def commits_path(self) -> str:
        return f"{self.base}/_commits"

    def commits(self) -> DataFrame | None:
        """The committed versions, or None when the table does not exist yet."""
        try:
            return (
                self.spark.read.schema(COMMIT_SCHEMA)
                .option("recursiveFileLookup", "true")
                .parquet(self.commits_path)
            )
        except AnalysisException as e:
            if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
                return None
            raise

    def latest_version(self, before: int | None = None) -> int | None:
        """Newest committed version, optionally the newest below ``before``."""
        c = self.commits()
        if c is None:
            return None
        if before is not None:
            c = c.where(F.col("version") < F.lit(before))
        row = c.agg(F.max("version").alias("v")).first()
        return None if row is None or row["v"] is None else int(row["v"])

    def is_committed(self, version: int) -> bool:
        c = self.commits()
        if c is None:
            return False
        return c.where(F.col("version") == F.lit(version)).limit(1).count() > 0

    def exists(self) -> bool:
        return self.latest_version() is not None

    def read(self, version: int | None = None) -> DataFrame:
        """A committed version (the newest by default) with the table's schema."""
        v = self.latest_version() if version is None else version
        if v is None:
            raise FileNotFoundError(f"destination {self.name} has no committed version")
        return self.spark.read.schema(self.schema).parquet(self.version_path(v))

    def empty(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema)

    def write_version(self, df: DataFrame, version: int) -> bool:
        """Writes ``df`` as ``version`` and commits it; False when it was already committed."""
        if self.is_committed(version):
            return False
        path = self.version_path(version)
        df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]).write.mode(
            "overwrite"
        ).parquet(path)
        marker = self.spark.range(1).select(F.lit(version).cast("bigint").alias("version"), F.lit(path).alias("path"))
        marker.coalesce(1).write.mode("errorifexists").parquet(
            f"{self.commits_path}/c{version:012d}"
        )
        return True

    def next_version(self) -> int:
        latest = self.latest_version()
        return 0 if latest is None else latest + 1

    def read_or(self, fallback: DataFrame) -> DataFrame:
        """The newest committed version, or ``fallback`` while nothing is committed.

        Lets a job start from a landed table without first copying it into the destination.
        """
        return fallback if not self.exists() else self.read()

    def create_if_absent(self, initial: DataFrame | None = None) -> bool:
        """Commits version 0 (``initial``, or empty) unless the table already exists."""
        if self.exists():
            return False
        return self.write_version(initial if initial is not None else self.empty(), 0)
