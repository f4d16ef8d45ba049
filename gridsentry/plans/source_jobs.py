"""Jobs that load raw tables into their clean, partitioned form and read it back.

Outputs go to a fresh folder under the shared checkpoint root
(``spark.checkpoint.dir``) when no target is given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gridsentry.session import scratch_folder
from gridsentry.sources import ingest
from gridsentry.sources.tables import latest_reading_time, read_readings, table_path


def ingest_readings(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    quarantine: str | None = None,
    earliest: dt.datetime | str = ingest.DEFAULT_EARLIEST,
) -> DataFrame:
    """Load the raw readings into the clean year/day partitioned table and read it back.

    Safe to rerun: rows already stored are not added again.
    """
    if target is None:
        folder = scratch_folder(spark, "clean-readings")
        target, quarantine = f"{folder}/readings", f"{folder}/quarantine"
    elif quarantine is None:
        quarantine = f"{target.rstrip('/')}_quarantine"
    ingest.ingest_files(spark, table_path(data_dir, "readings"), target, quarantine, earliest)
    return ingest.read_clean(spark, target)


def load_station_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station master, failing on a NULL or repeated station id."""
    return ingest.load_station_master(spark, table_path(data_dir, "substations"))


def new_year_range(latest: dt.datetime, hours: int = 2) -> tuple[dt.datetime, dt.datetime]:
    """``hours`` either side of the last New Year midnight at or before ``latest``."""
    midnight = dt.datetime(latest.year, 1, 1)
    return midnight - dt.timedelta(hours=hours), midnight + dt.timedelta(hours=hours)


def year_span_scan(
    spark: SparkSession,
    data_dir: str,
    start: dt.datetime | str | None = None,
    end: dt.datetime | str | None = None,
    clean_table: str | None = None,
) -> DataFrame:
    """Readings of a time range from the year/day partitioned table.

    Without a stored clean table, the raw readings are loaded into one first.
    The default range is the four hours around the last New Year in the data,
    the case that a single-year read gets wrong.
    """
    if clean_table is None:
        folder = scratch_folder(spark, "year-shards")
        clean_table = f"{folder}/readings"
        raw = spark.read.schema(ingest.READINGS_SCHEMA).parquet(table_path(data_dir, "readings"))
        ingest.with_partitions(raw).write.partitionBy(*ingest.PARTITION_COLUMNS).parquet(clean_table)
    if start is None or end is None:
        start, end = new_year_range(latest_reading_time(read_readings(spark, data_dir)))
    return ingest.read_time_range(spark, clean_table, start, end)
