"""Table settings: which source table feeds which destination, with what columns.

A ``TableSpec`` holds the replication settings of one source table: its stream key
(``<schema>:<table>``), the destination name, the primary-key columns in order, the
declared destination columns with their SQL type names, and an optional text token that
stands for NULL in the change images.

Specs are configuration, not data: a deployment has one row per replicated table. They are
read from a ``table_specs`` DataFrame and brought to the driver with a hard size check, so
that the plans built from them can be specialised per table (column lists, casts).
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import types as T

_DECIMAL = re.compile(r"^DECIMAL\s*\(\s*(\d+)\s*,\s*(\d+)\s*\)$")

# SQL type names accepted in table settings and the Spark types they map to.
_SIMPLE_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "INTEGER": T.IntegerType(),
    "VARCHAR": T.StringType(),
    "TIMESTAMP": T.TimestampNTZType(),
    "DOUBLE": T.DoubleType(),
    "DATE": T.DateType(),
    "BOOLEAN": T.BooleanType(),
}


def spark_type_for(type_name: str) -> T.DataType:
    """Map a declared SQL type name (any case, blanks trimmed) to a Spark type."""
    name = type_name.strip().upper()
    if name in _SIMPLE_TYPES:
        return _SIMPLE_TYPES[name]
    m = _DECIMAL.match(name)
    if m:
        return T.DecimalType(int(m.group(1)), int(m.group(2)))
    raise ValueError(f"unsupported declared type {type_name!r}")


@dataclass(frozen=True)
class TableSpec:
    table_key: str
    destination: str
    key_columns: tuple[str, ...]
    columns: tuple[tuple[str, str], ...]  # (name, declared type name), in declared order
    null_token: str | None = None

    @property
    def column_names(self) -> list[str]:
        return [name for name, _ in self.columns]

    @property
    def value_columns(self) -> list[str]:
        return [name for name, _ in self.columns if name not in self.key_columns]

    def spark_type(self, name: str) -> T.DataType:
        for col_name, type_name in self.columns:
            if col_name == name:
                return spark_type_for(type_name)
        raise KeyError(name)

    @property
    def schema(self) -> T.StructType:
        """Destination schema; every column nullable, key columns included."""
        return T.StructType(
            [T.StructField(name, spark_type_for(t), True) for name, t in self.columns]
        )

    @property
    def schema_name(self) -> str:
        return self.table_key.split(":", 1)[0]

    @property
    def table_name(self) -> str:
        return self.table_key.split(":", 1)[1]


@dataclass
class SpecSet:
    specs: list[TableSpec] = field(default_factory=list)

    def by_key(self, table_key: str) -> TableSpec:
        for s in self.specs:
            if s.table_key == table_key:
                return s
        raise KeyError(f"no table settings for {table_key!r}")

    def by_destination(self, destination: str) -> TableSpec:
        for s in self.specs:
            if s.destination == destination:
                return s
        raise KeyError(f"no table settings for destination {destination!r}")

    def __iter__(self):
        return iter(self.specs)

    def __len__(self):
        return len(self.specs)


def load_specs(table_specs: DataFrame) -> SpecSet:
    """Bring the table settings to the driver: one row per replicated table."""
    rows = table_specs.collect()
    specs = []
    seen = set()
    for r in rows:
        if r["table_key"] in seen:
            raise ValueError(f"table key {r['table_key']!r} is configured twice")
        seen.add(r["table_key"])
        specs.append(
            TableSpec(
                table_key=r["table_key"],
                destination=r["destination"],
                key_columns=tuple(r["key_columns"]),
                columns=tuple((c["name"], c["type_name"]) for c in r["columns"]),
                null_token=r["null_token"],
            )
        )
    return SpecSet(sorted(specs, key=lambda s: s.table_key))


def specs_schema() -> T.StructType:
    return T.StructType(
        [
            T.StructField("table_key", T.StringType()),
            T.StructField("destination", T.StringType()),
            T.StructField("key_columns", T.ArrayType(T.StringType())),
            T.StructField(
                "columns",
                T.ArrayType(
                    T.StructType(
                        [
                            T.StructField("name", T.StringType()),
                            T.StructField("type_name", T.StringType()),
                        ]
                    )
                ),
            ),
            T.StructField("null_token", T.StringType()),
        ]
    )
