"""SCADA against meter: pairing, percent differences, scores and rule sweeps.

Plan shape: pruned scan -> join to the (filtered, usually broadcast) solar
master -> one shuffle on (station, ts) to pair the two sources -> one shuffle
on (station, name[, window]) to score. Rule grids are evaluated in that same
single pass: rows are fanned out to the distinct window lengths, every
aggregate is computed in one ``agg`` and thresholds are applied afterwards, so
a grid of N rules costs one job, not N.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsentry.functions.columns import (
    METER_TAG,
    SCADA_TAG,
    SOLAR,
    hours_before,
    percent_difference,
    round2,
)
from gridsentry.operators.prepare import latest_ts_frame, with_anchor

DEFAULT_TAGS = (SCADA_TAG, METER_TAG)
STATION = ["substation_id", "substation_name"]
RULE_COLUMNS = ["substation_id", "substation_name", "diff_pct", "threshold_pct", "last_n_hours", "diff_func"]

# Aggregates a rule may name. Exact median: Spark's percentile keeps a
# value -> count map per group, so memory follows distinct values, not rows.
SCORE_FUNCTIONS = {
    "median": F.median,
    "max": F.max,
    "min": F.min,
    "mean": F.avg,
}


def tag_column(tag: str) -> str:
    """Output column of a source tag: the tag in lower case."""
    return tag.lower()


def score_function(name: str):
    try:
        return SCORE_FUNCTIONS[name]
    except KeyError:
        raise ValueError(f"unknown aggregate {name!r}; use one of {sorted(SCORE_FUNCTIONS)}") from None


def tag_means(tags: Sequence[str]) -> list[Column]:
    return [
        F.avg(F.when(F.col("source_tag") == F.lit(t), F.col("attribute_1"))).alias(tag_column(t))
        for t in tags
    ]


def source_pivot(readings: DataFrame, stations: DataFrame, tags: Sequence[str] = DEFAULT_TAGS) -> DataFrame:
    """Long readings to wide: one row per (type, capacity, station, name, ts).

    Rows need a non-null type, capacity, name and power. Each tag column holds
    the mean power of that group's rows with exactly that tag, NULL if none.
    Pivot values are explicit, so no job runs to discover them and a missing
    tag gives a NULL column instead of an error.
    """
    master = stations.where(
        F.col("energy_type").isNotNull()
        & F.col("capacity").isNotNull()
        & F.col("substation_name").isNotNull()
    ).select("substation_id", "substation_name", "energy_type", "capacity")
    rows = readings.where(F.col("attribute_1").isNotNull()).select(
        "substation_id", "source_tag", "ts", "attribute_1"
    )
    keys = ["energy_type", "capacity", "substation_id", "substation_name", "ts"]
    return rows.join(master, "substation_id").groupBy(*keys).agg(*tag_means(tags))


def paired_slots(readings: DataFrame, stations: DataFrame, kind: str = SOLAR, by_station: bool = False) -> DataFrame:
    """(station, name, ts) slots of ``kind`` stations where SCADA and meter both have a value.

    Only the two compared tags are read (the tag filter reaches the scan) and
    the master is filtered to complete rows of the wanted type before the
    join, so non-solar rows are dropped map-side. With ``by_station`` a station's
    slots are in one task, so that grouping them by station later moves no rows.
    """
    master = stations.where(
        (F.col("energy_type") == F.lit(kind))
        & F.col("capacity").isNotNull()
        & F.col("substation_name").isNotNull()
    ).select("substation_id", "substation_name", "energy_type", "capacity")
    rows = readings.where(
        F.col("source_tag").isin(*DEFAULT_TAGS) & F.col("attribute_1").isNotNull()
    ).select("substation_id", "source_tag", "ts", "attribute_1")
    keys = ["substation_id", "substation_name", "energy_type", "capacity", "ts"]
    scada, meter = (tag_column(t) for t in DEFAULT_TAGS)
    joined = rows.join(master, "substation_id")
    return (
        (joined.repartition("substation_id") if by_station else joined)
        .groupBy(*keys)
        .agg(*tag_means(DEFAULT_TAGS))
        .where(F.col(scada).isNotNull() & F.col(meter).isNotNull())
    )


def slot_differences(slots: DataFrame) -> DataFrame:
    """Absolute difference and percent difference of each paired slot."""
    scada, meter = (tag_column(t) for t in DEFAULT_TAGS)
    return slots.withColumns(
        {
            "imdas_scada_diff": F.abs(F.col(scada) - F.col(meter)),
            "imdas_scada_diff_pct": percent_difference(scada, meter),
        }
    )


def sweep_discrepancy_rules(
    diffs: DataFrame,
    thresholds: Sequence[int] = (15,),
    hours: Sequence[int] = (3,),
    funcs: Sequence[str] = ("median",),
    run_keys: Sequence[str] = (),
) -> DataFrame:
    """Every (threshold, hours, aggregate) rule over paired slots, in one pass.

    The anchor is the newest slot over all stations. A slot counts for a
    window of ``h`` hours when ``ts >= anchor - h``. Each rule emits one row
    per (station, name) whose aggregate percent reaches its threshold, with
    the aggregate rounded to 2 decimals as ``diff_pct``. The output equals the
    union of the single-rule runs, duplicates kept.

    ``run_keys`` (for example ``run_at`` in a backfill) evaluates many
    independent runs at once, each with its own anchor.
    """
    run_keys = list(run_keys)
    hour_list = sorted(set(int(h) for h in hours))
    func_list = list(dict.fromkeys(funcs))
    threshold_list = sorted(set(int(t) for t in thresholds))
    for f in func_list:
        score_function(f)
    if not hour_list or not func_list or not threshold_list:
        return diffs.sparkSession.createDataFrame(
            [], "substation_id string, substation_name string, diff_pct double, "
            "threshold_pct int, last_n_hours int, diff_func string"
        )
    base = diffs.select(*run_keys, *STATION, "ts", "imdas_scada_diff_pct")
    if run_keys:
        anchors = diffs.groupBy(*run_keys).agg(F.max("ts").alias("anchor"))
        anchored = base.join(F.broadcast(anchors), run_keys)  # a row per run
    else:
        anchored = with_anchor(base, latest_ts_frame(diffs))
    windows = F.filter(
        F.array(*[F.lit(h) for h in hour_list]),
        lambda h: F.col("ts") >= hours_before("anchor", h),
    )
    fanned = anchored.withColumn("last_n_hours", F.explode(windows))
    pct = F.col("imdas_scada_diff_pct")
    scored = fanned.groupBy(*run_keys, *STATION, "last_n_hours").agg(
        *[score_function(f)(pct).alias(f"agg_{f}") for f in func_list]
    )
    long = scored.select(
        *run_keys,
        *STATION,
        "last_n_hours",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(f).alias("diff_func"), F.col(f"agg_{f}").alias("agg"))
                    for f in func_list
                ]
            )
        ).alias("s"),
    ).select(*run_keys, *STATION, "last_n_hours", "s.diff_func", "s.agg")
    ruled = long.withColumn(
        "threshold_pct", F.explode(F.array(*[F.lit(t) for t in threshold_list]))
    ).where(F.col("agg") >= F.col("threshold_pct"))
    return ruled.select(
        *run_keys,
        "substation_id",
        "substation_name",
        round2("agg").alias("diff_pct"),
        F.col("threshold_pct").cast("int"),
        F.col("last_n_hours").cast("int"),
        "diff_func",
    )


def order_discrepancies(alerts: DataFrame) -> DataFrame:
    """Descending (function, score, station): ``median`` before ``max``."""
    return alerts.orderBy(F.desc("diff_func"), F.desc("diff_pct"), F.desc("substation_id"))


def order_series(df: DataFrame) -> DataFrame:
    """Ascending (station, ts), for output only."""
    return df.orderBy("substation_id", "ts")


def union_rule_results(*frames: DataFrame) -> DataFrame:
    """UNION ALL of per-rule results, duplicates kept (the sweep returns the same rows in one pass)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def attach_evidence(alerts: DataFrame, diffs: DataFrame) -> DataFrame:
    """Every paired slot of each alerted station, one copy per fired rule."""
    scada, meter = (tag_column(t) for t in DEFAULT_TAGS)
    return diffs.join(alerts, STATION).select(
        "substation_id",
        "substation_name",
        "energy_type",
        "capacity",
        "ts",
        scada,
        meter,
        "imdas_scada_diff",
        "imdas_scada_diff_pct",
        "diff_pct",
        "threshold_pct",
        "last_n_hours",
        "diff_func",
    )


def unpaired_slots(readings: DataFrame) -> DataFrame:
    """(station, ts) where exactly one of SCADA and meter delivered a value."""
    scada, meter = DEFAULT_TAGS
    counts = (
        readings.where(F.col("source_tag").isin(scada, meter) & F.col("attribute_1").isNotNull())
        .groupBy("substation_id", "ts")
        .agg(
            F.count_if(F.col("source_tag") == F.lit(scada)).alias("n_scada"),
            F.count_if(F.col("source_tag") == F.lit(meter)).alias("n_meter"),
        )
    )
    only_scada = F.col("n_meter") == 0
    return counts.where((F.col("n_scada") == 0) != only_scada).select(
        "substation_id",
        "ts",
        F.when(only_scada, F.lit(scada)).otherwise(F.lit(meter)).alias("present_tag"),
        F.when(only_scada, F.lit(meter)).otherwise(F.lit(scada)).alias("missing_tag"),
        F.when(only_scada, F.col("n_scada")).otherwise(F.col("n_meter")).cast("bigint").alias("n_rows"),
    )


def station_scores(diffs: DataFrame) -> DataFrame:
    """Per (station, name): slot counts and median, max, min and mean percent."""
    pct = F.col("imdas_scada_diff_pct")
    return diffs.groupBy(*STATION).agg(
        F.count(F.lit(1)).alias("n_slots"),
        F.count(pct).alias("n_scored"),
        F.median(pct).alias("median_pct"),
        F.max(pct).alias("max_pct"),
        F.min(pct).alias("min_pct"),
        F.avg(pct).alias("mean_pct"),
    )


def top_stations(scores: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` stations with the highest median percent, ranked 1 to k.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps k
    rows); the rank is numbered over those k rows only.
    """
    top = (
        scores.where(F.col("median_pct").isNotNull())
        .orderBy(F.desc("median_pct"), F.asc("substation_id"), F.asc("substation_name"))
        .limit(k)
        .select("substation_id", "substation_name", "median_pct", "n_scored")
    )
    # The window sees at most k rows: it runs after the limit.
    from pyspark.sql import Window

    w = Window.orderBy(F.desc("median_pct"), F.asc("substation_id"), F.asc("substation_name"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *top.columns)


def approx_station_scores(diffs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median percent per station with bounded memory per group.

    ``percentile_approx`` keeps a fixed-size summary, so a station with years
    of history costs the same memory as one with an hour. Its rank error is
    at most ``n / accuracy``.
    """
    pct = F.col("imdas_scada_diff_pct")
    return (
        diffs.groupBy(*STATION)
        .agg(
            F.count(pct).alias("n_scored"),
            F.percentile_approx(pct, 0.5, accuracy).alias("approx_median_pct"),
        )
        .where(F.col("n_scored") > 0)
    )
