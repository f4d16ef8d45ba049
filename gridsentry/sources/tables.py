"""Fixed schemas and readers for the telemetry tables.

Every reader declares its schema instead of inferring it, so a malformed file
fails loudly and Spark never scans data just to learn its types. Readers only
build lazy plans: filters and column selections applied later reach the
Parquet scan as pushed filters and a pruned read schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridsentry.functions.columns import nan_to_null

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("auto_index", T.LongType()),
        T.StructField("substation_id", T.StringType()),
        T.StructField("source_tag", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("attribute_1", T.DoubleType()),
        T.StructField("attribute_2", T.DoubleType()),
        T.StructField("attribute_3", T.DoubleType()),
        T.StructField("attribute_4", T.DoubleType()),
        T.StructField("attribute_5", T.DoubleType()),
    ]
)

READING_BYTES = 8  # that a reading takes in a Parquet file, at least

# The columns the detectors use; the other attributes are pruned at the scan.
POWER_COLUMNS = ["auto_index", "substation_id", "source_tag", "ts", "attribute_1"]

SUBSTATIONS_SCHEMA = T.StructType(
    [
        T.StructField("substation_id", T.StringType()),
        T.StructField("substation_name", T.StringType()),
        T.StructField("energy_type", T.StringType()),
        T.StructField("capacity", T.DoubleType()),
    ]
)

LEVELS_SCHEMA = T.StructType(
    [
        T.StructField("level", T.IntegerType()),
        T.StructField("min_gap_minutes", T.IntegerType()),
        T.StructField("label", T.StringType()),
    ]
)

CONTACTS_SCHEMA = T.StructType(
    [
        T.StructField("substation_id", T.StringType()),
        T.StructField("level", T.IntegerType()),
        T.StructField("email", T.StringType()),
        T.StructField("contact_name", T.StringType()),
    ]
)

SENT_ALERTS_SCHEMA = T.StructType(
    [
        T.StructField("substation_id", T.StringType()),
        T.StructField("last_ts", T.TimestampNTZType()),
        T.StructField("level", T.IntegerType()),
        T.StructField("sent_at", T.TimestampNTZType()),
    ]
)

DELIVERIES_SCHEMA = T.StructType(
    [T.StructField("auto_index", T.LongType()), T.StructField("stored_at", T.TimestampNTZType())]
)

TABLE_SCHEMAS = {
    "readings": READINGS_SCHEMA,
    "substations": SUBSTATIONS_SCHEMA,
    "escalation_levels": LEVELS_SCHEMA,
    "gap_contacts": CONTACTS_SCHEMA,
    "sent_alerts": SENT_ALERTS_SCHEMA,
    "deliveries": DELIVERIES_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """Location of a table under a data folder (``<root>/<name>.parquet``)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files of a stored table."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(folder).getLength()


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the known tables with its fixed schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


def read_readings(
    spark: SparkSession, root: str, *, all_columns: bool = False, keep_nan: bool = False, since: Column | None = None
) -> DataFrame:
    """The readings fact table, by default with NaN turned into NULL in the power column.

    Only the columns the detectors use are selected unless ``all_columns``,
    which prunes the unused attributes from the Parquet read schema.
    ``keep_nan`` returns the stored values unchanged. With ``since``, rows from
    that time on are read; of a table partitioned by ``date`` only those days.
    """
    df = read_table(spark, root, "readings")
    if since is not None:
        df = df.where(F.col("ts") >= since)
        if "date" in df.columns:
            df = df.where(F.col("date") >= F.to_date(since))
    if not all_columns:
        df = df.select(*POWER_COLUMNS)
    if keep_nan:
        return df
    return df.withColumn("attribute_1", nan_to_null("attribute_1"))


def read_substations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "substations")


def read_levels(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "escalation_levels")


def read_contacts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "gap_contacts")


def read_sent_alerts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sent_alerts")


def all_attributes_nan_to_null(df: DataFrame) -> DataFrame:
    """NaN becomes NULL in every ``attribute_*`` column."""
    return df.withColumns(
        {c: nan_to_null(c) for c in df.columns if c.startswith("attribute_")}
    )


def latest_reading_time(readings: DataFrame):
    """The newest ``ts`` in the readings, as a Python datetime (or None).

    One scalar aggregate; used as the default ``as_of`` when a job replays a
    stored table instead of running on the wall clock.
    """
    return readings.agg(F.max("ts").alias("m")).first()["m"]


def read_readings_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    lower_index: int,
    upper_index: int,
    num_partitions: int,
    properties: dict | None = None,
) -> DataFrame:
    """Readings straight from the operational database.

    The read is split into ``num_partitions`` parallel range queries on
    ``auto_index`` (the increasing surrogate key), so no single connection
    pulls the whole table; filters on the result are pushed into each query.
    """
    df = spark.read.jdbc(
        url,
        table,
        column="auto_index",
        lowerBound=lower_index,
        upperBound=upper_index,
        numPartitions=num_partitions,
        properties=properties or {},
    )
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in READINGS_SCHEMA.fields]
    ).withColumn("attribute_1", nan_to_null("attribute_1"))
