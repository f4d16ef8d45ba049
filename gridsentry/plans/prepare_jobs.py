"""Jobs exposing the preparation steps every detector starts from.

Each public function takes ``(spark, data_dir)`` plus keyword parameters and
returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from gridsentry.functions.columns import NIGHT_END, NIGHT_START, SOLAR
from gridsentry.operators import prepare
from gridsentry.plans.common import Tables, resolve_as_of


def lookback_readings(
    spark: SparkSession, data_dir: str, as_of: dt.datetime | str | None = None, hours: int = 4
) -> DataFrame:
    """Readings from ``as_of - hours`` onward: the pull of every hourly job."""
    t = Tables(spark, data_dir)
    return t.pulled(resolve_as_of(t, as_of), hours, keep_nan=True)


def trailing_window(spark: SparkSession, data_dir: str, hours: int = 3) -> DataFrame:
    """Readings within ``hours`` of the newest timestamp, with that anchor on each row."""
    return prepare.trailing_window(Tables(spark, data_dir).stored_readings, hours)


def round_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Power rounded to 2 decimals (halves to even), NaN as NULL."""
    return prepare.round_readings(Tables(spark, data_dir).readings)


def enriched_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with the master's name, energy type and capacity."""
    t = Tables(spark, data_dir)
    return prepare.enrich_readings(t.stored_readings, t.substations)


def solar_night_mask(
    spark: SparkSession, data_dir: str, start: str = NIGHT_START, end: str = NIGHT_END
) -> DataFrame:
    """Enriched readings without solar night rows."""
    t = Tables(spark, data_dir)
    return prepare.mask_solar_night(prepare.enrich_readings(t.stored_readings, t.substations), start, end)


def energy_type_filter(spark: SparkSession, data_dir: str, kind: str = SOLAR) -> DataFrame:
    """Enriched readings of stations of one energy type (exact match)."""
    t = Tables(spark, data_dir)
    return prepare.only_energy_type(prepare.enrich_readings(t.stored_readings, t.substations), kind)


def station_selection(spark: SparkSession, data_dir: str, ids: Iterable[str] | None = None) -> DataFrame:
    """Readings of the listed stations; ``None`` keeps all."""
    return prepare.select_stations(Tables(spark, data_dir).stored_readings, ids)


def latest_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest reading time and the number of readings."""
    return prepare.latest_timestamp(Tables(spark, data_dir).readings)


def report_span(
    spark: SparkSession, data_dir: str, as_of: dt.datetime | str | None = None, hours: int = 4
) -> DataFrame:
    """First and last timestamp of the pull, with its ``dd MMM HH:mm to HH:mm`` label."""
    t = Tables(spark, data_dir)
    pulled = t.pulled(resolve_as_of(t, as_of), hours)
    return prepare.report_span(pulled.select("ts"))

