"""Loading raw readings into the clean, year/day partitioned table.

The clean table is plain Parquet partitioned by ``year`` and ``date`` of
``ts``. A load is a merge on ``auto_index``: rows already stored are skipped,
so reruns and overlapping files add nothing, and a load that stopped half way
is finished by running it again. A given ``auto_index`` always lands in the same
partition, so new rows are compared with the stored rows of their own days only.
"""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridsentry.operators.prepare import ts_literal
from gridsentry.sources.tables import READINGS_SCHEMA, SUBSTATIONS_SCHEMA, all_attributes_nan_to_null

DEFAULT_EARLIEST = "2020-01-01 00:00:00"
STATION_ID_PATTERN = r"^SS[0-9]+\z"
PARTITION_COLUMNS = ["year", "date"]
ROWS_PER_TASK = 1_000_000  # of a write; also about the rows of a file
READING_COLUMNS = [f.name for f in READINGS_SCHEMA.fields]
PARTITIONED_SCHEMA = T.StructType(
    [*READINGS_SCHEMA.fields, T.StructField("year", T.IntegerType()), T.StructField("date", T.DateType())]
)


def bad_row_reason(earliest: dt.datetime | str = DEFAULT_EARLIEST) -> Column:
    """Why a raw row is rejected, or NULL for a good row."""
    key_missing = (
        F.col("auto_index").isNull()
        | F.col("substation_id").isNull()
        | F.col("source_tag").isNull()
        | F.col("ts").isNull()
    )
    return (
        F.when(key_missing, F.lit("missing key"))
        .when(~F.col("substation_id").rlike(STATION_ID_PATTERN), F.lit("bad station id"))
        .when(F.col("ts") < ts_literal(earliest), F.lit("timestamp before earliest"))
    )


def split_raw(raw: DataFrame, earliest: dt.datetime | str = DEFAULT_EARLIEST) -> tuple[DataFrame, DataFrame]:
    """(good rows; bad rows with a ``reason``). NaN becomes NULL.

    Good rows may repeat; ``merge_into_clean`` can store each ``auto_index`` once.
    """
    checked = all_attributes_nan_to_null(raw.select(*READING_COLUMNS)).withColumn(
        "reason", bad_row_reason(earliest)
    )
    good = checked.where(F.col("reason").isNull()).drop("reason")
    bad = checked.where(F.col("reason").isNotNull())
    return good, bad


def with_partitions(df: DataFrame) -> DataFrame:
    return df.withColumns({"year": F.year("ts"), "date": F.to_date("ts")})


def stored_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stored table, or no rows if nothing has been stored yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def rows_by_day(rows: DataFrame) -> dict[dt.date, int]:
    """The dates of the rows, in order, with their number of rows; a batch holds few dates."""
    return dict(sorted(map(tuple, rows.groupBy(F.to_date("ts")).count().collect())))


def days_of(rows: DataFrame) -> list[dt.date]:
    return [*rows_by_day(rows)]


def read_days(spark: SparkSession, target: str, days: list[dt.date]) -> DataFrame:
    """The stored readings of some days; no other day is read."""
    stored = stored_or_empty(spark, target, PARTITIONED_SCHEMA)
    years = sorted({day.year for day in days})
    return stored.where(F.col("year").isin(years) & F.col("date").isin(days)).select(*READING_COLUMNS)


def by_day(rows: DataFrame, sizes: dict[dt.date, int], *keys: str) -> DataFrame:
    """``rows`` with their partition columns, dealt to tasks of about ``ROWS_PER_TASK`` rows each; ``_task`` is its number.

    ``sizes`` has the number of rows of each day. A small day is in one task, a
    large one in several, and rows with equal ``keys`` of a day stay together.
    So tasks can sort in memory, and a day's files are neither many nor huge.
    """
    starts = itertools.accumulate(sizes.values(), initial=0)
    days = rows.sparkSession.createDataFrame([(d, a, n) for (d, n), a in zip(sizes.items(), starts)], "date date, _start long, _size long")
    place = F.floor((F.col("_start") + F.pmod(F.xxhash64(*keys), "_size")) / F.lit(ROWS_PER_TASK)).cast("int")
    placed = with_partitions(rows).join(F.broadcast(days), "date").withColumn("_task", place).drop("_start", "_size")
    return placed.repartitionById(sum(sizes.values()) // ROWS_PER_TASK + 1, "_task")


def merge_into_clean(spark: SparkSession, good: DataFrame, target: str, once: bool = False) -> list[dt.date]:
    """Append the rows of ``good`` whose ``auto_index`` is not stored yet, and return the days of all its rows.

    With ``once`` copies of a row within ``good`` are stored once.
    One write job; its output is committed at the end of the job, so readers
    see either none or all of a load's files.
    """
    sizes = rows_by_day(good)
    stored = read_days(spark, target, [*sizes]).select("auto_index")
    new = good if stored.isEmpty() else good.join(stored, "auto_index", "left_anti")
    rows = by_day(new, sizes, "auto_index")
    if once:
        copies = Window.partitionBy(*PARTITION_COLUMNS, "auto_index", "_task").orderBy("auto_index")
        rows = rows.withColumn("_copy", F.row_number().over(copies)).where("_copy = 1")
    # Sorted inside each file, row-group statistics let station and time filters skip most of it.
    rows = rows.select(*READING_COLUMNS, *PARTITION_COLUMNS).sortWithinPartitions(*PARTITION_COLUMNS, "substation_id", "source_tag", "ts")
    rows.write.mode("append").partitionBy(*PARTITION_COLUMNS).parquet(target)
    return [*sizes]


def append_quarantine(bad: DataFrame, quarantine: str) -> None:
    """Add the bad rows that are not in the quarantine yet, each once."""
    known = stored_or_empty(bad.sparkSession, quarantine, bad.schema)
    bad.subtract(known).write.mode("append").parquet(quarantine)


def read_raw(spark: SparkSession, source: str) -> DataFrame:
    """Raw reading files with the fixed schema."""
    return spark.read.schema(READINGS_SCHEMA).parquet(source)


def ingest_files(
    spark: SparkSession,
    source: str,
    target: str,
    quarantine: str,
    earliest: dt.datetime | str = DEFAULT_EARLIEST,
) -> None:
    """Load raw reading files into the clean table, quarantining bad rows."""
    good, bad = split_raw(read_raw(spark, source), earliest)
    merge_into_clean(spark, good, target, once=True)
    append_quarantine(bad, quarantine)


def read_clean(spark: SparkSession, target: str) -> DataFrame:
    """The clean table with its reading columns (partition columns dropped)."""
    return spark.read.schema(PARTITIONED_SCHEMA).parquet(target).select(*READING_COLUMNS)


def read_time_range(
    spark: SparkSession,
    target: str,
    start: dt.datetime | str,
    end: dt.datetime | str,
) -> DataFrame:
    """Rows with ``start <= ts <= end`` from the year/day partitioned table.

    The year and date predicates name the partition columns, so only the
    partitions the range touches are listed and read, including both years of
    a range that crosses New Year.
    """
    start_ts, end_ts = ts_literal(start), ts_literal(end)
    df = spark.read.parquet(target)
    return df.where(
        F.col("year").between(F.year(start_ts), F.year(end_ts))
        & F.col("date").between(F.to_date(start_ts), F.to_date(end_ts))
        & F.col("ts").between(start_ts, end_ts)
    ).select(*READING_COLUMNS)


def load_station_master(spark: SparkSession, path: str) -> DataFrame:
    """The station master with a fixed schema, checked for a unique non-null id.

    The check is part of the returned query: evaluating it fails with an error
    naming the offending id if any id is NULL or repeated, so a bad master
    yields nothing instead of a silently wrong join.
    """
    master = spark.read.schema(SUBSTATIONS_SCHEMA).parquet(path)
    return checked_master(master)


def checked_master(master: DataFrame) -> DataFrame:
    from pyspark.sql import Window

    cols = [f.name for f in SUBSTATIONS_SCHEMA.fields]
    n = F.count(F.lit(1)).over(Window.partitionBy("substation_id"))
    problem = F.when(F.col("substation_id").isNull(), F.lit("station master has a NULL substation_id")).when(
        F.col("_n") > 1, F.format_string("station master repeats substation_id %s", F.col("substation_id"))
    )
    return (
        master.select(*cols)
        .withColumn("_n", n)
        .withColumn("_ok", F.when(problem.isNull(), F.lit(True)).otherwise(F.raise_error(problem)))
        .where(F.col("_ok"))
        .select(*cols)
    )
