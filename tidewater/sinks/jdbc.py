"""Replication into a table of a JDBC database: stage, one ``MERGE``, drop.

Per micro-batch the net changes are written by the executors into a staging table named for
the query and batch (replaced, never appended, if the batch repeats), then the driver sends
one ``MERGE`` statement and a ``DROP`` of the staging table. Values never enter statement
text: the statement only names quoted identifiers, and the rows travel through the staging
table. The destination is created from a nullable schema when absent and never altered.

The statements go through ``java.sql.DriverManager`` via the session's JVM gateway, so this
sink needs a classic (non-Connect) session and the database's JDBC driver on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import changes as C
from tidewater.spec import TableSpec


def quote(identifier: str) -> str:
    return '"' + identifier.replace('"', '""') + '"'


def merge_statement(destination: str, staging: str, spec: TableSpec, mode: str = "convergent") -> str:
    """``MERGE`` of a staging table of net changes (one row per key) into the destination.

    ``convergent``: a delete removes the key's rows, any other change overwrites or inserts.
    ``literal``: update when matched, delete when matched, insert when not matched; a
    create on a live key changes nothing.
    """
    on = " AND ".join(f"T.{quote(k)} = S.{quote(k)}" for k in spec.key_columns)
    vals = spec.value_columns
    sets = ", ".join(f"{quote(c)} = S.{quote(c)}" for c in vals)
    cols = ", ".join(quote(c) for c in spec.column_names)
    src_cols = ", ".join(f"S.{quote(c)}" for c in spec.column_names)
    clauses = []
    if mode == "convergent":
        clauses.append("WHEN MATCHED AND S.\"_action\" = 'DELETE' THEN DELETE")
        if vals:
            clauses.append(f"WHEN MATCHED AND S.\"_action\" = 'INSERT' THEN UPDATE SET {sets}")
    elif mode == "literal":
        if vals:
            clauses.append(
                f"WHEN MATCHED AND S.\"_action\" = 'INSERT' AND S.\"_is_update\" THEN UPDATE SET {sets}"
            )
        clauses.append("WHEN MATCHED AND S.\"_action\" = 'DELETE' THEN DELETE")
    else:
        raise ValueError(mode)
    clauses.append(f"WHEN NOT MATCHED AND S.\"_action\" = 'INSERT' THEN INSERT ({cols}) VALUES ({src_cols})")
    return f"MERGE INTO {quote(destination)} T USING {quote(staging)} S ON {on} " + " ".join(clauses)


def staging_name(destination: str, query_id: str, batch_id: int) -> str:
    return f"STG_{destination}_{query_id}_{batch_id}"


class JdbcMergeSink:
    """``foreachBatch`` function replicating one table into a JDBC destination."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: dict[str, str],
        spec: TableSpec,
        query_id: str,
        mode: str = "convergent",
    ):
        self.spark = spark
        self.url = url
        self.properties = properties
        self.spec = spec
        self.query_id = query_id
        self.mode = mode

    def _execute(self, *statements: str) -> None:
        jvm = self.spark._jvm
        props = jvm.java.util.Properties()
        for k, v in self.properties.items():
            props.setProperty(k, v)
        conn = jvm.java.sql.DriverManager.getConnection(self.url, props)
        try:
            for sql in statements:
                stmt = conn.createStatement()
                try:
                    stmt.executeUpdate(sql)
                finally:
                    stmt.close()
        finally:
            conn.close()

    def create_if_absent(self) -> None:
        empty = self.spark.createDataFrame([], self.spec.schema)
        empty.write.jdbc(self.url, quote(self.spec.destination), mode="ignore", properties=self.properties)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        net = C.net_changes(batch, self.spec, split=self.mode == "convergent")
        staged = net.select(*self.spec.column_names, "_action", "_is_update")
        if staged.isEmpty():
            return
        self.create_if_absent()
        staging = staging_name(self.spec.destination, self.query_id, batch_id)
        staged.write.jdbc(self.url, quote(staging), mode="overwrite", properties=self.properties)
        self._execute(
            merge_statement(self.spec.destination, staging, self.spec, self.mode),
            f"DROP TABLE {quote(staging)}",
        )


def read_destination(spark: SparkSession, url: str, spec: TableSpec, properties: dict[str, str]) -> DataFrame:
    """The destination read back with its declared columns (timestamps without time zone)."""
    df = spark.read.option("preferTimestampNTZ", "true").jdbc(url, quote(spec.destination), properties=properties)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in spec.schema.fields])
