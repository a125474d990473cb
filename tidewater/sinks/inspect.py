"""Inspection taps: counts of what flows past a named point, without changing the data.

A tap is a named observation (``DataFrame.observe``): Spark computes its aggregates while the
rows stream through the plan, with no extra job and no effect on the rows. Batch jobs read
the values from the returned ``Observation`` once an action has run; streaming queries
report them under ``observedMetrics`` in every progress report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tidewater.functions.columns import n_rows


def change_list_metrics() -> list:
    """Items and changes of a stream of row events (each event is one change list)."""
    return [
        F.count(F.lit(1)).alias("items"),
        F.coalesce(F.sum(F.coalesce(n_rows(), F.lit(0))), F.lit(0)).cast("bigint").alias("changes"),
    ]


def tap(df: DataFrame, label: str, *metrics) -> DataFrame:
    """Streaming tap: ``df`` unchanged, with ``metrics`` reported under ``label``."""
    return df.observe(label, *(metrics or change_list_metrics()))


def tap_batch(df: DataFrame, label: str, *metrics) -> tuple[DataFrame, Observation]:
    """Batch tap: ``df`` unchanged plus the observation to read after an action."""
    obs = Observation(label)
    return df.observe(obs, *(metrics or change_list_metrics())), obs
