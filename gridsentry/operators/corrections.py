"""Measurements as last delivered, and the latest values of each day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MEASUREMENT = ["substation_id", "source_tag", "ts"]


def latest_deliveries(readings: DataFrame, keys: Sequence[str] = MEASUREMENT) -> DataFrame:
    """One row per measurement: its delivery with the greatest ``auto_index``, and ``n_deliveries``.

    The last delivery counts even where it lacks a value that an earlier one
    had. Rows must be unique in ``auto_index``. ``keys`` may add columns that a
    measurement's rows have in common, such as those by which they are dealt to tasks.
    """
    same = Window.partitionBy(*keys).orderBy("auto_index")
    whole = same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    counted = readings.withColumns({"n_deliveries": F.count("*").over(whole), "_number": F.row_number().over(same)})
    return counted.where("_number = n_deliveries").drop("_number")


def last_value_of_day(readings: DataFrame) -> DataFrame:
    """``substation_id``, ``date`` and the latest ``last_ts`` with a value on that day."""
    rows = readings.where(F.col("attribute_1").isNotNull())
    return rows.groupBy("substation_id", F.to_date("ts").alias("date")).agg(F.max("ts").alias("last_ts"))
