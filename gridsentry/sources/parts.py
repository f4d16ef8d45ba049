"""Stored tables whose parts (days, runs) are replaced as a whole.

Every write goes into a folder of its own, and a record then says which parts
it holds. Readers take each part from the newest recorded write. A write that
stopped half way is therefore never seen, and nothing that a reader may be
using is changed or deleted. A table has one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORDS = "part string, number long, version string"


def _records(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.schema(RECORDS).parquet(f"{root}/records")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], RECORDS)


def current_parts(spark: SparkSession, root: str) -> dict[str, str]:
    """Each part's newest version: a row per stored day or run reaches the driver."""
    newest = _records(spark, root).groupBy("part").agg(F.max_by("version", "number").alias("version"))
    return {r["part"]: r["version"] for r in newest.collect()}


def replace_parts(rows: DataFrame, root: str, parts: Iterable[object], part: str, above: tuple[str, ...] = ()) -> None:
    """Store ``rows`` as the new content of ``parts``, also of those without a row.

    ``part`` is the column that names a row's part; ``above`` are columns whose
    folders lie over those of the parts.
    """
    spark, names = rows.sparkSession, [str(p) for p in parts]
    if not names:
        return
    number = (_records(spark, root).agg(F.max("number")).first()[0] or 0) + 1
    version = f"v{number}-{uuid.uuid4().hex[:12]}"
    rows.write.partitionBy(*above, part).parquet(f"{root}/data/version={version}")
    records = spark.createDataFrame([(name, number, version) for name in names], RECORDS)
    records.coalesce(1).write.mode("append").parquet(f"{root}/records")


def read_parts(spark: SparkSession, root: str, schema: T.StructType, part: str, wanted: Iterable[object] | None = None) -> DataFrame:
    """The newest rows of all parts, or of the ``wanted`` ones; no other folder is read.

    ``schema`` has the stored columns, those that name folders last.
    """
    current = current_parts(spark, root)
    if wanted is not None:
        current = {name: current[name] for name in map(str, wanted) if name in current}
    if not current:
        return spark.createDataFrame([], schema)
    folders = [f"{root}/data/version={v}" for v in sorted({*current.values()})]
    columns = T.StructType([*schema.fields, T.StructField("version", T.StringType())])
    stored = spark.read.schema(columns).option("basePath", f"{root}/data").parquet(*folders)
    newest = F.concat_ws("/", "version", F.col(part).cast("string")).isin([f"{v}/{name}" for name, v in current.items()])
    return stored.where(newest).drop("version")
