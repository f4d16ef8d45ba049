"""Stuck-value detection inside the data-anchored window of an hourly job.

A rule is (hours, min_repeats). Each rule has its own window, ``ts >= anchor -
hours`` where the anchor is the newest pulled timestamp, and runs are found
and numbered inside that window, so a shorter window cuts and renumbers runs.
All rules of a grid are evaluated in one pass: pulled rows are fanned out to
the distinct window lengths and the window length becomes part of the series
key of the run detector.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsentry.functions.columns import hours_before, is_solar_night
from gridsentry.operators.prepare import latest_ts_frame, with_anchor
from gridsentry.operators.runs import SERIES, flag_runs, run_table
from gridsentry.session import materialize

RULE_KEY = "last_hours"


def rule_pairs(hours: Sequence[int], min_repeats: Sequence[int]) -> list[tuple[int, int]]:
    """Every (hours, min_repeats) pair, skipping pairs with more repeats than hours."""
    return [
        (int(h), int(n))
        for h in sorted(set(hours))
        for n in sorted(set(min_repeats))
        if int(n) <= int(h)
    ]


def rules_frame(spark, pairs: list[tuple[int, int]]) -> DataFrame:
    """The rule grid as a DataFrame; its size is known from the parameters."""
    return F.broadcast(spark.createDataFrame(pairs, "last_hours int, min_repeats int"))


def window_rows(
    pulled: DataFrame, hours: Sequence[int], run_keys: Sequence[str] = (), anchors: DataFrame | None = None
) -> DataFrame:
    """Pulled rows fanned out to every rule window they fall in, solar night removed.

    ``pulled`` must be enriched (``energy_type``) and rounded. The anchor is the
    newest pulled ``ts`` (per ``run_keys`` group when given, else global) and is
    taken before the night mask. ``anchors`` has it per group where ``pulled``
    lacks feeds.
    """
    hour_list = sorted(set(int(h) for h in hours))
    if run_keys:
        # One row per run; AQE broadcasts it once its size is measured, and the
        # shuffle on the run key spreads the fanned-out rows over all tasks.
        if anchors is None:
            anchors = pulled.groupBy(*run_keys).agg(F.max("ts").alias("anchor"))
        anchored = pulled.join(anchors, list(run_keys))
    else:
        anchored = with_anchor(pulled, latest_ts_frame(pulled))
    windows = F.filter(
        F.array(*[F.lit(h) for h in hour_list]),
        lambda h: F.col("ts") >= hours_before("anchor", h),
    )
    return (
        anchored.where(~is_solar_night("ts", "energy_type"))
        .withColumn(RULE_KEY, F.explode(windows))
        .drop("anchor")
    )


@dataclass
class StuckResult:
    """The frames of one stuck-value evaluation; all lazy."""

    pulled: DataFrame
    flagged: DataFrame
    kept: DataFrame
    evidence: DataFrame
    summary: DataFrame


def evaluate_stuck_rules(
    pulled: DataFrame,
    hours: Sequence[int] = (4,),
    min_repeats: Sequence[int] = (4,),
    run_keys: Sequence[str] = (),
    materialize_flags: bool = True,
    anchors: DataFrame | None = None,
) -> StuckResult:
    """Flags, kept series, evidence and summary of the stuck-value rules.

    ``pulled``: enriched, rounded readings of the job's pull. ``run_keys``
    (for example ``run_at`` in a backfill) evaluates many independent runs at
    once; every grouping then includes them. ``anchors`` is as in ``window_rows``.
    """
    run_keys = list(run_keys)
    spark = pulled.sparkSession
    pairs = rule_pairs(hours, min_repeats)
    series = [*run_keys, *SERIES]
    if not pairs:
        rows = pulled.limit(0).withColumns(
            {RULE_KEY: F.lit(None).cast("int"), "min_repeats": F.lit(None).cast("int"),
             "repeat_group": F.lit(None).cast("bigint"), "num_repeats": F.lit(None).cast("bigint")}
        )
        flagged = rows
    else:
        rows = window_rows(pulled, [h for h, _ in pairs], run_keys, anchors)
        # A feed's window is a few hours long, so one task can sort it whole.
        labeled = flag_runs(rows, keys=[*run_keys, RULE_KEY, *SERIES], value="attribute_1", bucket_seconds=None)
        flagged = labeled.join(rules_frame(spark, pairs), RULE_KEY).where(
            F.col("num_repeats") >= F.col("min_repeats")
        )
        if materialize_flags:
            # Flags feed the kept series, the evidence, the summary and the
            # reports; computing them once is cheaper than once per output.
            flagged = materialize(flagged)
    flags = flagged.select(*series, "ts", "auto_index", "repeat_group", "num_repeats").distinct()
    first = flagged.groupBy(*series).agg(
        F.min_by(F.col("attribute_1"), F.struct("ts", "auto_index")).alias("first_value")
    )
    kept = first.where(~F.col("first_value").eqNullSafe(F.lit(0.0))).select(*series)
    evidence = pulled.join(flags, [*series, "ts", "auto_index"], "left").join(kept, series, "left_semi")
    evidence = evidence.select(
        *run_keys,
        "auto_index",
        "substation_id",
        "substation_name",
        "energy_type",
        "capacity",
        "source_tag",
        "ts",
        "attribute_1",
        "repeat_group",
        "num_repeats",
    )
    summary = evidence.select(
        *run_keys, "substation_id", "substation_name", "source_tag", "num_repeats"
    ).distinct()
    return StuckResult(pulled, flagged, kept, evidence, summary)


def sweep_repeat_rules(
    pulled: DataFrame,
    hours: Sequence[int],
    min_repeats: Sequence[int],
) -> DataFrame:
    """One row per (rule, series, run) with at least ``min_repeats`` rows; no zero rule."""
    spark = pulled.sparkSession
    pairs = rule_pairs(hours, min_repeats)
    cols = [RULE_KEY, "min_repeats", *SERIES, "repeat_group", "first_ts", "last_ts", "value", "num_repeats"]
    if not pairs:
        return spark.createDataFrame(
            [], "last_hours int, min_repeats int, substation_id string, source_tag string, "
            "repeat_group bigint, first_ts timestamp_ntz, last_ts timestamp_ntz, value double, num_repeats bigint"
        )
    rows = window_rows(pulled, [h for h, _ in pairs])
    runs = run_table(rows, keys=[RULE_KEY, *SERIES], value="attribute_1", bucket_seconds=None)
    return (
        runs.join(rules_frame(spark, pairs), RULE_KEY)
        .where(F.col("num_repeats") >= F.col("min_repeats"))
        .select(*cols)
    )


def count_runs_per_rule(sweep: DataFrame, hours: Sequence[int], min_repeats: Sequence[int]) -> DataFrame:
    """Runs and series found by each evaluated rule, 0 for rules finding none."""
    spark = sweep.sparkSession
    pairs = rule_pairs(hours, min_repeats)
    counts = sweep.groupBy(RULE_KEY, "min_repeats").agg(
        F.count_distinct("substation_id", "source_tag", "repeat_group").alias("num_alerts"),
        F.count_distinct("substation_id", "source_tag").alias("num_series"),
    )
    return (
        spark.createDataFrame(pairs, "last_hours int, min_repeats int")
        .join(counts, [RULE_KEY, "min_repeats"], "left")
        .select(
            RULE_KEY,
            "min_repeats",
            F.coalesce("num_alerts", F.lit(0)).cast("bigint").alias("num_alerts"),
            F.coalesce("num_series", F.lit(0)).cast("bigint").alias("num_series"),
        )
    )


def order_repeats(df: DataFrame) -> DataFrame:
    """Descending run length (missing lengths last), then station and tag, for output only."""
    return df.orderBy(F.desc_nulls_last("num_repeats"), F.desc("substation_id"), F.desc("source_tag"))
