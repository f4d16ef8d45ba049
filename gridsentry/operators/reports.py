"""Report tables: chart data per alerted item and one digest row per report.

These replace drawing and mailing: the data that a chart or a mail would
show is produced as DataFrames, and delivery is left to downstream tools.
Per-item aggregates hold one 4-hour pull of one station or feed, so their
size is bounded by the lookback, not by history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsentry.functions.columns import null_safe_string, two_decimal_text

DISCREPANCY_SUBJECT = "DATA ALERTS: SCADA METER DIFFERENCE"
STUCK_SUBJECT = "DATA ALERTS: REPEATED TIMESTAMPS"


def discrepancy_titles(evidence: DataFrame) -> DataFrame:
    """Per alerted station: ``'<id> <name> <pct>% [<funcs>]'``.

    Name and percent come from the station's top evidence row by (function,
    percent) descending; funcs are its distinct functions, descending.
    """
    top = F.max_by(F.struct("substation_name", "diff_pct"), F.struct("diff_func", "diff_pct"))
    per_station = evidence.groupBy("substation_id").agg(
        top.alias("top"),
        F.concat_ws(",", F.sort_array(F.collect_set("diff_func"), asc=False)).alias("funcs"),
    )
    title = F.concat(
        F.col("substation_id"),
        F.lit(" "),
        null_safe_string("top.substation_name"),
        F.lit(" "),
        two_decimal_text("top.diff_pct"),
        F.lit("% ["),
        F.col("funcs"),
        F.lit("]"),
    )
    return per_station.select("substation_id", title.alias("title"))


def _digest(items: DataFrame, span: DataFrame, subject: str) -> DataFrame:
    """One row: the span (scalar subqueries over ``span``) and the sorted titles."""
    agg = items.agg(
        F.count(F.lit(1)).alias("n_alerts"), F.sort_array(F.collect_list("title")).alias("titles")
    ).withColumns(
        {"first_ts": span.select("first_ts").scalar(), "last_ts": span.select("last_ts").scalar()}
    )
    subject_col = F.format_string(
        f"{subject} (%s to %s)", F.date_format("first_ts", "HH:mm"), F.date_format("last_ts", "HH:mm")
    )
    return agg.where((F.col("n_alerts") > 0) & F.col("first_ts").isNotNull()).select(
        subject_col.alias("subject"), "first_ts", "last_ts", "n_alerts", "titles"
    )


def discrepancy_digest(evidence: DataFrame) -> DataFrame:
    """One row per discrepancy report; no evidence gives no row."""
    span = evidence.agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return _digest(discrepancy_titles(evidence), span, DISCREPANCY_SUBJECT)


def discrepancy_chart_series(evidence: DataFrame) -> DataFrame:
    """Per alerted station: title and distinct (ts, SCADA, meter) points by time."""
    points = evidence.groupBy("substation_id").agg(
        F.array_sort(F.collect_set(F.struct("ts", "pss_scada_clt", "pss_meter_res"))).alias("points")
    )
    return discrepancy_titles(evidence).join(points, "substation_id").select("substation_id", "title", "points")


def stuck_titles(evidence: DataFrame) -> DataFrame:
    """Per kept feed: ``'<id>_<name>: <tag> (<n> repeats)'`` with its longest run."""
    per_series = evidence.groupBy("substation_id", "source_tag").agg(
        F.max("substation_name").alias("substation_name"), F.max("num_repeats").alias("n")
    )
    title = F.format_string(
        "%s_%s: %s (%d repeats)",
        F.col("substation_id"),
        null_safe_string("substation_name"),
        F.col("source_tag"),
        F.col("n"),
    )
    return per_series.select("substation_id", "source_tag", title.alias("title"))


def stuck_digest(evidence: DataFrame, flagged: DataFrame) -> DataFrame:
    """One row per stuck-value report; span from flagged rows before zero suppression."""
    span = flagged.agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return _digest(stuck_titles(evidence), span, STUCK_SUBJECT)


def stuck_chart_series(evidence: DataFrame) -> DataFrame:
    """Per kept feed: title and every evidence row as (ts, value, run length), in order."""
    points = evidence.groupBy("substation_id", "source_tag").agg(
        F.array_sort(F.collect_list(F.struct("ts", "auto_index", "attribute_1", "num_repeats"))).alias("p")
    )
    points = points.select(
        "substation_id",
        "source_tag",
        F.transform(
            "p",
            lambda x: F.struct(
                x["ts"].alias("ts"), x["attribute_1"].alias("attribute_1"), x["num_repeats"].alias("num_repeats")
            ),
        ).alias("points"),
    )
    return stuck_titles(evidence).join(points, ["substation_id", "source_tag"]).select(
        "substation_id", "source_tag", "title", "points"
    )
