"""Reading tables and keeping intermediate results where every executor sees them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridsentry.session import scratch_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def kept(df: DataFrame, purpose: str, file_rows: int = 0) -> str:
    """Write ``df`` to a new folder of the shared scratch space and return its path.

    A file holds at most ``file_rows`` rows, or any number if that is 0.
    """
    path = scratch_folder(df.sparkSession, purpose) + "/data"
    df.write.option("maxRecordsPerFile", file_rows).parquet(path)
    return path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and continue from the copy.

    Used for narrow results that are read more than once. The copy outlives
    lost executors, cuts the lineage and gives the planner exact sizes.
    """
    return df.sparkSession.read.schema(df.schema).parquet(kept(df, purpose))
