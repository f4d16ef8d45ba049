"""Row-level preparation shared by the detectors: pulls, windows, joins, masks.

Every function maps DataFrame to DataFrame and composes with
``DataFrame.transform``. None of them reads the clock or collects data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsentry.functions.columns import (
    NIGHT_END,
    NIGHT_START,
    SOLAR,
    hours_before,
    is_solar_night,
    round2,
)

MASTER_COLUMNS = ["substation_name", "energy_type", "capacity"]


def ts_literal(value: dt.datetime | str):
    """A zone-less timestamp literal, so it compares with ``ts`` directly."""
    return F.lit(value if isinstance(value, str) else value.isoformat(sep=" ")).cast(
        "timestamp_ntz"
    )


def up_to(df: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Rows with ``ts <= as_of``: what a run at ``as_of`` could have seen."""
    return df.where(F.col("ts") <= ts_literal(as_of))


def with_anchor(df: DataFrame, anchor: DataFrame, name: str = "anchor") -> DataFrame:
    """Attach a one-row, one-value aggregate to every row as a scalar subquery.

    Spark evaluates the subquery once, before the main query, and uses its
    value like a literal; no join is needed, and the anchor is never computed
    with an unpartitioned window.
    """
    return df.withColumn(name, anchor.select(anchor.columns[0]).scalar())


def latest_ts_frame(df: DataFrame, name: str = "anchor") -> DataFrame:
    """One row holding the greatest ``ts`` of ``df``."""
    return df.agg(F.max("ts").alias(name))


def trailing_window(df: DataFrame, hours: int = 3, anchor_of: DataFrame | None = None) -> DataFrame:
    """Rows with ``ts >= anchor - hours``, where anchor is the newest ``ts``.

    The anchor is taken over ``anchor_of`` (default: ``df`` itself) across all
    stations and tags, and kept on every row as ``anchor``.
    """
    anchor = latest_ts_frame(anchor_of if anchor_of is not None else df)
    return with_anchor(df, anchor).where(F.col("ts") >= hours_before("anchor", hours))


def latest_timestamp(df: DataFrame) -> DataFrame:
    """One row: the newest ``ts`` and the number of rows."""
    return df.agg(F.max("ts").alias("latest_ts"), F.count(F.lit(1)).alias("n_rows"))


def enrich_readings(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Left join of readings to the station master on the exact station id.

    The master is one row per station, so no reading is dropped or multiplied.
    The planner broadcasts it when its measured size is under the broadcast
    threshold and falls back to a shuffle join otherwise.
    """
    master = stations.select("substation_id", *MASTER_COLUMNS)
    return readings.join(master, "substation_id", "left").select(
        *readings.columns, *MASTER_COLUMNS
    )


def only_energy_type(df: DataFrame, kind: str = SOLAR) -> DataFrame:
    """Rows whose ``energy_type`` equals ``kind`` exactly (case and spaces count)."""
    return df.where(F.col("energy_type") == F.lit(kind))


def mask_solar_night(df: DataFrame, start: str = NIGHT_START, end: str = NIGHT_END) -> DataFrame:
    """Drop solar rows at or before ``start`` and at or after ``end``."""
    return df.where(~is_solar_night("ts", "energy_type", start, end))


def round_readings(df: DataFrame, column: str = "attribute_1") -> DataFrame:
    """Round power to 2 decimals, halves to even, before equality tests."""
    return df.withColumn(column, round2(column))


def select_stations(df: DataFrame, ids: Iterable[str] | None = None) -> DataFrame:
    """Keep rows of the listed stations; ``None`` keeps every station.

    The list is a small table of its own, and the planner picks the join by its size.
    """
    if ids is None:
        return df
    listed = df.sparkSession.range(1).select(
        F.explode(F.lit(sorted(set(ids))).cast("array<string>")).alias("substation_id")
    )
    return df.join(listed, "substation_id", "left_semi")


def report_span(df: DataFrame) -> DataFrame:
    """First and last ``ts`` of a report, with a ``dd MMM HH:mm to HH:mm`` label.

    Empty input gives no row.
    """
    span = df.agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return span.where(F.col("first_ts").isNotNull()).withColumn(
        "label",
        F.concat(
            F.date_format("first_ts", "dd MMM HH:mm"),
            F.lit(" to "),
            F.date_format("last_ts", "HH:mm"),
        ),
    )
