"""Shared pieces of the job entry points: table loading and default times."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gridsentry.functions.columns import hours_before
from gridsentry.operators.prepare import ts_literal
from gridsentry.sources import tables


@dataclass
class Tables:
    """Lazy frames of one data folder; nothing is read until an action runs."""

    spark: SparkSession
    root: str
    readings_root: str | None = None  # where the readings are, if not under ``root``

    @property
    def readings(self) -> DataFrame:
        return tables.read_readings(self.spark, self.readings_root or self.root)

    @property
    def stored_readings(self) -> DataFrame:
        """Power columns exactly as stored (NaN kept)."""
        return tables.read_readings(self.spark, self.readings_root or self.root, keep_nan=True)

    def pulled(self, as_of: dt.datetime | str, hours: int, keep_nan: bool = False) -> DataFrame:
        """Readings from ``hours`` before ``as_of`` on, from the days that hold them."""
        since = hours_before(ts_literal(as_of), hours)
        return tables.read_readings(self.spark, self.readings_root or self.root, keep_nan=keep_nan, since=since)

    def about_n_readings(self) -> int:
        """The number of readings, judged by the size of their files; no job is started."""
        path = tables.table_path(self.readings_root or self.root, "readings")
        return tables.stored_bytes(self.spark, path) // tables.READING_BYTES

    @property
    def substations(self) -> DataFrame:
        return tables.read_substations(self.spark, self.root)

    @property
    def levels(self) -> DataFrame:
        return tables.read_levels(self.spark, self.root)

    @property
    def contacts(self) -> DataFrame:
        return tables.read_contacts(self.spark, self.root)

    @property
    def sent_alerts(self) -> DataFrame:
        return tables.read_sent_alerts(self.spark, self.root)

    @property
    def deliveries(self) -> DataFrame:
        """When each reading was stored."""
        return tables.read_table(self.spark, self.root, "deliveries")


def resolve_as_of(t: Tables, as_of: dt.datetime | str | None) -> dt.datetime | str:
    """``as_of`` as given, or the newest reading time when replaying a stored table.

    Hourly production runs pass the wall-clock time, which costs nothing; the
    default serves replays, where "now" is the end of the data.
    """
    if as_of is not None:
        return as_of
    latest = tables.latest_reading_time(t.readings)
    if latest is None:
        raise ValueError("readings are empty: pass as_of explicitly")
    return latest


def whole_hour(value: dt.datetime) -> dt.datetime:
    return value.replace(minute=0, second=0, microsecond=0)


def default_period(t: Tables, start, end, days: int = 7) -> tuple[dt.datetime, dt.datetime]:
    """Backfill period: given bounds, else the ``days`` days of hourly runs up to
    the hour of the newest reading."""
    if end is None:
        end = whole_hour(tables.latest_reading_time(t.readings))
    if isinstance(end, str):
        end = dt.datetime.fromisoformat(end)
    if start is None:
        start = end - dt.timedelta(hours=24 * days - 1)
    if isinstance(start, str):
        start = dt.datetime.fromisoformat(start)
    return start, end
