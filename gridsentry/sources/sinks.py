"""Writers for the job outputs: CSV reports, the sent-alert log, published status.

Every write is one Spark job, and Spark's commit protocol makes a job's files
visible together when it commits. Writers never delete anything they did not
create in the same call.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsentry.sources.tables import SENT_ALERTS_SCHEMA


def span_name(prefix: str, first_ts: dt.datetime, last_ts: dt.datetime) -> str:
    """Report name from its first and last timestamp, e.g. ``alerts_20250102_1030_1415``.

    ``HHmm`` rather than ``HH:mm``: colons are not portable in Hadoop paths.
    """
    return f"{prefix}_{first_ts:%Y%m%d_%H%M}_{last_ts:%H%M}"


def report_bounds(df: DataFrame, ts_column: str = "ts") -> tuple[dt.datetime, dt.datetime] | None:
    """First and last timestamp of a report's rows (one aggregate), or None if empty."""
    row = df.agg(F.min(ts_column).alias("a"), F.max(ts_column).alias("b")).first()
    if row is None or row["a"] is None:
        return None
    return row["a"], row["b"]


def write_summary_csv(
    summary: DataFrame,
    root: str,
    prefix: str,
    bounds: tuple[dt.datetime, dt.datetime] | None,
    sort_by: list | None = None,
) -> str | None:
    """Write an alert summary as one CSV file with a header, named by its span.

    A summary has one row per alerted item, so it is gathered into a single
    partition; nothing is written (and None returned) when there is no alert.
    """
    if bounds is None:
        return None
    path = f"{root.rstrip('/')}/{span_name(prefix, *bounds)}"
    out = summary.coalesce(1)
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    out.write.mode("overwrite").option("header", True).csv(path)
    return path


def write_evidence_csv(evidence: DataFrame, path: str) -> None:
    """Write all evidence rows as CSV with a header to a fixed folder, replacing
    the previous run's output; the write stays distributed."""
    evidence.write.mode("overwrite").option("header", True).csv(path)


def append_sent_log(new_rows: DataFrame, log_path: str) -> None:
    """Append newly sent alerts to the log in one committed write.

    ``new_rows`` must already exclude what the log holds (see
    ``gridsentry.operators.gaps.merge_sent``), which makes a rerun add nothing.
    """
    cols = [f.name for f in SENT_ALERTS_SCHEMA.fields]
    new_rows.select(*cols).write.mode("append").parquet(log_path)


def log_exists(spark: SparkSession, log_path: str) -> bool:
    """Whether a stored log is there; only a missing path counts as absent,
    any other read error is raised."""
    try:
        spark.read.schema(SENT_ALERTS_SCHEMA).parquet(log_path).limit(1).collect()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return False
        raise
    return True


def read_sent_log(spark: SparkSession, log_path: str) -> DataFrame:
    return spark.read.schema(SENT_ALERTS_SCHEMA).parquet(log_path)


def publish_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as a new version of a published table.

    Each publish goes to its own ``version=<millis>`` folder and readers take
    the newest one, so a reader sees the previous version until the new one is
    committed; nothing is overwritten in place.
    """
    version = int(time.time() * 1000)
    path = f"{root.rstrip('/')}/version={version}"
    df.write.mode("errorifexists").parquet(path)
    return path


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """The newest published version of a table written by ``publish_version``."""
    versions = spark.read.parquet(root)
    newest = versions.agg(F.max("version").alias("v")).first()["v"]
    return versions.where(F.col("version") == F.lit(newest)).drop("version")
