"""Spark session settings the jobs are tuned for, and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. AQE re-plans joins from measured sizes (a
# broadcast only when the built side is really small), coalesces small
# shuffle partitions and splits skewed ones.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Remove materialized intermediates once nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def shuffle_partitions_for(input_bytes: int, target_bytes: int = 256 << 20) -> int:
    """Initial shuffle partitions for an input size, about ``target_bytes`` each.

    For cluster runs set ``spark.sql.shuffle.partitions`` (or AQE's
    ``spark.sql.adaptive.coalescePartitions.initialPartitionNum``) to this, so
    that shuffle blocks fit executor memory without spilling; AQE then merges
    the partitions that turn out small and splits skewed join partitions.
    """
    return max(1, -(-int(input_bytes) // int(target_bytes)))


def build_session(master: str | None = None, app_name: str = "gridsentry", **conf: str) -> SparkSession:
    """A session with the defaults above; extra settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a local master with no setting, a fresh temporary folder is created and
    registered; on a cluster the setting is required, because a machine-local
    folder would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
    path = tempfile.mkdtemp(prefix="gridsentry-checkpoints-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir().rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique path under the checkpoint root for one run's outputs; writers create it."""
    root = checkpoint_root(spark)
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and continue from the copy.

    Used where one intermediate result feeds several outputs: the copy is
    computed once, survives the loss of executors, and cuts the lineage.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
