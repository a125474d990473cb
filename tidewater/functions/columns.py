"""Column expressions shared by the change-log operators.

Everything here is a built-in Spark expression, so it stays inside whole-stage code
generation; nothing runs Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.spec import TableSpec, spark_type_for

# Event kinds that carry row changes, and the operation code each becomes.
ROW_KINDS = ("write", "update", "delete")
OP_CODES = {"write": "c", "update": "u", "delete": "d"}

# Text form of a declared TIMESTAMP value: date, time, optional fraction of up to six digits.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"


def is_row_event(kind: str = "kind") -> Column:
    """Exact, case-sensitive match on the three row-event kinds."""
    return F.col(kind).isin(*ROW_KINDS)


def op_code(kind: str = "kind") -> Column:
    return (
        F.when(F.col(kind) == "write", F.lit("c"))
        .when(F.col(kind) == "update", F.lit("u"))
        .when(F.col(kind) == "delete", F.lit("d"))
    )


def table_key(schema: str = "schema_name", table: str = "table_name") -> Column:
    """``<schema>:<table>`` exactly as landed; NULL when either part is NULL."""
    return F.concat(F.col(schema), F.lit(":"), F.col(table))


def table_key_is(key: str, schema: str = "schema_name", table: str = "table_name") -> Column:
    """Predicate equal to ``table_key() == key`` written on the raw columns.

    Written as equalities on ``schema_name`` and ``table_name`` so that the Parquet scan can
    push it down; every split of the key at a colon is allowed, which keeps it exact.
    """
    parts = [
        (F.col(schema) == key[:i]) & (F.col(table) == key[i + 1 :])
        for i, ch in enumerate(key)
        if ch == ":"
    ]
    if not parts:
        return F.lit(False)
    return reduce(lambda a, b: a | b, parts)


def is_one_of_tables(keys: Iterable[str]) -> Column:
    """True for rows of any of the tables, on the raw columns so that the scan can skip the rest."""
    return reduce(lambda a, b: a | b, [table_key_is(key) for key in keys], F.lit(False))


def n_rows(rows: str = "rows") -> Column:
    """Number of row images; 0 for an empty list, NULL when the list is NULL."""
    return F.when(F.col(rows).isNull(), F.lit(None).cast("int")).otherwise(F.size(F.col(rows)))


def image_for(op: str = "op", values: str = "values", after: str = "after_values") -> Column:
    """The image that carries a change: ``after_values`` for updates, ``values`` otherwise."""
    return F.when(F.col(op) == "u", F.col(after)).otherwise(F.col(values))


def epoch_to_timestamp_ntz(seconds: Column) -> Column:
    """UTC wall-clock time of epoch seconds, independent of the session time zone."""
    return F.expr("timestamp_ntz'1970-01-01 00:00:00'") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), seconds.cast("decimal(18,6)")
    )


def epoch_to_date(seconds: Column) -> Column:
    """UTC calendar date of epoch seconds, independent of the session time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(seconds / 86400).cast("int"))


def hour_of(seconds: Column) -> Column:
    """UTC hour (as timestamp_ntz) of epoch seconds."""
    return epoch_to_timestamp_ntz(seconds - F.pmod(seconds, F.lit(3600)))


def null_token_applied(raw: Column, token: str | None) -> Column:
    """Text exactly equal to the table's null token (case and blanks significant) -> NULL."""
    if token is None:
        return raw
    return F.when(raw == F.lit(token), F.lit(None).cast("string")).otherwise(raw)


def typed_value(raw: Column, data_type: T.DataType) -> Column:
    """Value of a declared type read from its text; NULL when the text is not a valid literal.

    Surrounding blanks are allowed. Timestamps must look like ``YYYY-MM-DD HH:MM:SS`` with an
    optional fraction of up to six digits; other types follow Spark's ANSI cast rules, under
    which out-of-range numbers are invalid.
    """
    if isinstance(data_type, T.StringType):
        return raw
    if isinstance(data_type, T.TimestampNTZType):
        trimmed = F.trim(raw)
        return F.when(
            trimmed.rlike(TIMESTAMP_TEXT), trimmed.try_cast(T.TimestampNTZType())
        )
    return raw.try_cast(data_type)


def is_invalid(raw: Column, data_type: T.DataType) -> Column:
    """True when the text is present but not a valid literal of the declared type."""
    if isinstance(data_type, T.StringType):
        return F.lit(False)
    return raw.isNotNull() & typed_value(raw, data_type).isNull()


def strict_typed_value(raw: Column, data_type: T.DataType, column_name: str) -> Column:
    """Typed value that fails the job, naming the column, instead of turning bad text into NULL."""
    if isinstance(data_type, T.StringType):
        return raw
    return F.when(
        is_invalid(raw, data_type),
        F.raise_error(
            F.concat(
                F.lit(f"value of column {column_name} is not a valid {data_type.simpleString()}: "),
                raw,
            )
        ).cast(data_type),
    ).otherwise(typed_value(raw, data_type))


def required_value(image: Column, column_name: str) -> Column:
    """The image's text for a declared column; the job fails, naming it, if it is absent."""
    return F.when(
        image.isNotNull() & ~F.map_contains_key(image, F.lit(column_name)),
        F.raise_error(F.lit(f"change image lacks declared column {column_name}")).cast("string"),
    ).otherwise(image.getItem(column_name))


def key_text(image: Column, key_columns: list[str] | tuple[str, ...]) -> Column:
    """Key columns' texts joined with '|'; NULL when any of them is absent or NULL."""
    parts = [image.getItem(k) for k in key_columns]
    all_present = reduce(lambda a, b: a & b, [p.isNotNull() for p in parts])
    return F.when(all_present, F.concat_ws("|", *parts))


def declared_types(spec: TableSpec) -> list[tuple[str, T.DataType]]:
    return [(name, spark_type_for(t)) for name, t in spec.columns]


def declared_type_name(type_name: Column) -> Column:
    """Spark type name of a declared SQL type name (any case, blanks trimmed); NULL if unknown."""
    t = F.upper(F.trim(type_name))
    dec = r"^DECIMAL\s*\(\s*(\d+)\s*,\s*(\d+)\s*\)$"
    return (
        F.when(t == "BIGINT", F.lit("bigint"))
        .when(t.isin("INT", "INTEGER"), F.lit("int"))
        .when(t == "VARCHAR", F.lit("string"))
        .when(t == "TIMESTAMP", F.lit("timestamp_ntz"))
        .when(t == "DOUBLE", F.lit("double"))
        .when(t == "DATE", F.lit("date"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(
            t.rlike(dec),
            F.concat(
                F.lit("decimal("),
                F.regexp_extract(t, dec, 1).cast("int").cast("string"),
                F.lit(","),
                F.regexp_extract(t, dec, 2).cast("int").cast("string"),
                F.lit(")"),
            ),
        )
    )
