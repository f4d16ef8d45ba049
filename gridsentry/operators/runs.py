"""Runs of equal consecutive values per series (gaps and islands), at any skew.

A run is a maximal stretch of consecutive rows of one series, in
``(ts, auto_index)`` order, with equal non-null values. Every NULL is a run of
its own, identical repeated rows count separately and time gaps do not split a
run. Runs are numbered 1, 2, ... in series order (``repeat_group``) and carry
their row count (``num_repeats``).

The obvious plan, ``Window.partitionBy(series).orderBy(ts)``, sends a whole
series to one task. That suits the few hours of an hourly job, whose callers
ask for it with ``bucket_seconds=None``. Over a long history a feed that holds
a third of all rows would run in a single task, so there the work is split in
two levels:

1. Rows are windowed per (series, time bucket), by default one day. Each task
   sees at most one bucket of one feed and numbers the runs inside it
   (``_local_run``) and counts each run piece (``_piece_len``).
2. One summary row per (series, bucket) holds the number of local runs and the
   value, length and end of the first and the last piece. Windows over these
   small rows, per series in bucket order, decide whether each bucket's first
   run continues the previous bucket's last run, turn the local numbers into
   global ones with a running sum, and add up the pieces of a run that bucket
   edges cut.

The bucket summaries are then joined back on (series, bucket), which is the
partitioning the rows already have, so rows are shuffled exactly once. A run is
returned from the bucket it starts in, so runs are not shuffled at all, and what
a task holds does not grow with the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridsentry.functions.columns import truncate_seconds

SERIES = ["substation_id", "source_tag"]
DAY_SECONDS = 86400
ROWS_PER_TASK = 300_000


def _label_whole_series(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Single-level plan: one ordered window per series, for short periods."""
    w = Window.partitionBy(*keys).orderBy(*_ORDER)
    v = F.col(value)
    prev = F.lag(v).over(w)
    starts = F.when(v.isNotNull() & prev.isNotNull() & (v == prev), 0).otherwise(1)
    labeled = rows.withColumn(
        "repeat_group",
        F.sum(starts).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("bigint"),
    )
    return labeled.withColumn(
        "num_repeats", F.count(F.lit(1)).over(Window.partitionBy(*keys, "repeat_group")).cast("bigint")
    )

_ORDER = ["ts", "auto_index"]


def _tasks_for(rows: DataFrame, n_rows: int | None) -> int:
    """So many that each holds few rows however large the table is, and can sort in memory."""
    return (rows.count() if n_rows is None else n_rows) // ROWS_PER_TASK + 1


def _label_local_runs(rows: DataFrame, keys: list[str], value: str, bucket_seconds: int, tasks: int) -> DataFrame:
    w = Window.partitionBy(*keys, "_bucket").orderBy(*_ORDER)
    v = F.col(value)
    prev = F.lag(v).over(w)
    starts = F.when(v.isNotNull() & prev.isNotNull() & (v == prev), 0).otherwise(1)
    # The join with the summaries drops rows without a time; dropped here, both its sides can use one shuffle.
    bucketed = rows.withColumn("_bucket", truncate_seconds("ts", bucket_seconds)).where(F.col("_bucket").isNotNull())
    if tasks > 1:
        bucketed = bucketed.repartition(tasks, *keys, "_bucket")
    return bucketed.withColumn("_local_run", F.sum(starts).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))


def _run_pieces(labeled: DataFrame, keys: list[str], value: str) -> DataFrame:
    """One row per run and bucket; the rows are partitioned for it already."""
    return labeled.groupBy(*keys, "_bucket", "_local_run").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.max(value).alias("value"),
        F.count(F.lit(1)).alias("n"),
    )


def _bucket_links(pieces: DataFrame, keys: list[str], tasks: int) -> DataFrame:
    """Per (series, bucket): offset and continuation flag, and the whole length and end of its first and last run."""
    first = F.col("_local_run") == 1
    summary = pieces.groupBy(*keys, "_bucket").agg(
        F.max("_local_run").alias("_n_local"),
        F.max(F.when(first, F.col("value"))).alias("_first_value"),
        F.max(F.when(first, F.col("n"))).alias("_first_len"),
        F.max(F.when(first, F.col("last_ts"))).alias("_first_end"),
        F.max_by("value", "_local_run").alias("_last_value"),
        F.max_by("n", "_local_run").alias("_last_len"),
        F.max("last_ts").alias("_last_end"),
    )
    if tasks > 1:
        summary = summary.repartition(tasks, *keys)
    w = Window.partitionBy(*keys).orderBy("_bucket")
    continues = F.lag("_last_value").over(w) == F.col("_first_value")
    linked = summary.withColumn("_cont", F.when(continues, 1).otherwise(0).cast("bigint"))
    before = F.sum(F.col("_n_local") - F.col("_cont")).over(w.rowsBetween(Window.unboundedPreceding, -1))
    # Where the last run of a bucket ends as the first of several in a later one, that bucket's piece is added here.
    ending = (F.col("_cont") == 1) & (F.col("_n_local") > 1)
    linked = linked.withColumns(
        {
            "_offset": F.coalesce(before, F.lit(0)).cast("bigint"),
            "_next_len": F.lead(F.when(ending, F.col("_first_len"))).over(w),
            "_next_end": F.lead(F.when(ending, F.col("_first_end"))).over(w),
        }
    ).withColumn("_last_run", F.col("_offset") + F.col("_n_local") - F.col("_cont"))
    run = Window.partitionBy(*keys, "_last_run")
    totals = linked.withColumns(
        {
            "_last_total": F.sum(F.col("_last_len") + F.coalesce("_next_len", F.lit(0))).over(run),
            "_run_end": F.max(F.greatest("_last_end", "_next_end")).over(run),
        }
    )
    first_total = F.when(F.col("_cont") == 1, F.lag("_last_total").over(w)).otherwise(F.col("_first_len"))
    return totals.select(*keys, "_bucket", "_n_local", "_cont", "_offset", "_last_total", "_run_end", first_total.alias("_first_total"))


def flag_runs(
    rows: DataFrame,
    keys: Sequence[str] = SERIES,
    value: str = "attribute_1",
    bucket_seconds: int | None = DAY_SECONDS,
    n_rows: int | None = None,
) -> DataFrame:
    """Every row with its run number ``repeat_group`` and run length ``num_repeats``.

    ``rows`` needs the ``keys`` columns, ``ts``, ``auto_index`` and ``value``.
    The two-level plan bounds every task by one bucket of one series; with
    ``bucket_seconds=None`` each series is sorted whole in one task. ``n_rows``
    is about the number of rows; they are counted if it is not given.
    """
    keys = list(keys)
    if bucket_seconds is None:
        return _label_whole_series(rows, keys, value).select(*rows.columns, "repeat_group", "num_repeats")
    tasks = _tasks_for(rows, n_rows)
    labeled = _label_local_runs(rows, keys, value, bucket_seconds, tasks)
    links = _bucket_links(_run_pieces(labeled, keys, value), keys, tasks)
    # Same hash partitioning as the rows have (a subset of the keys), so no new shuffle.
    piece = Window.partitionBy(*keys, "_bucket", "_local_run")
    joined = labeled.withColumn("_piece_len", F.count(F.lit(1)).over(piece)).join(links, [*keys, "_bucket"])
    local = F.col("_local_run")
    return joined.withColumns(
        {
            "repeat_group": (F.col("_offset") + local - F.col("_cont")).cast("bigint"),
            "num_repeats": F.when(local == F.col("_n_local"), F.col("_last_total"))
            .when(local == 1, F.col("_first_total"))
            .otherwise(F.col("_piece_len"))
            .cast("bigint"),
        }
    ).select(*rows.columns, "repeat_group", "num_repeats")


def run_table(
    rows: DataFrame,
    keys: Sequence[str] = SERIES,
    value: str = "attribute_1",
    bucket_seconds: int | None = DAY_SECONDS,
    n_rows: int | None = None,
) -> DataFrame:
    """One row per run: keys, ``repeat_group``, ``first_ts``, ``last_ts``, ``value``, ``num_repeats``.

    In the two-level plan runs are built from run pieces (one row per run per
    bucket), so rows are never joined back. The piece a run starts with takes
    its length and end from the bucket summaries and stands for the whole run.
    ``bucket_seconds`` and ``n_rows`` are as in ``flag_runs``.
    """
    keys = list(keys)
    if bucket_seconds is None:
        labeled = _label_whole_series(rows, keys, value)
        return labeled.groupBy(*keys, "repeat_group").agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.max(value).alias("value"),
            F.count(F.lit(1)).cast("bigint").alias("num_repeats"),
        )
    tasks = _tasks_for(rows, n_rows)
    pieces = _run_pieces(_label_local_runs(rows, keys, value, bucket_seconds, tasks), keys, value)
    local, last = F.col("_local_run"), F.col("_local_run") == F.col("_n_local")
    started = pieces.join(_bucket_links(pieces, keys, tasks), [*keys, "_bucket"]).where((local > 1) | (F.col("_cont") == 0))
    return started.select(
        *keys,
        (F.col("_offset") + local - F.col("_cont")).cast("bigint").alias("repeat_group"),
        "first_ts",
        F.when(last, F.col("_run_end")).otherwise(F.col("last_ts")).alias("last_ts"),
        "value",
        F.when(last, F.col("_last_total")).otherwise(F.col("n")).cast("bigint").alias("num_repeats"),
    )


def long_runs(runs: DataFrame, n: int = 4) -> DataFrame:
    """Runs of at least ``n`` rows."""
    return runs.where(F.col("num_repeats") >= n)


def flagged_series(runs: DataFrame, n: int = 4, keys: Sequence[str] = SERIES) -> DataFrame:
    """Series with a run of at least ``n`` rows, with how much of them is in such runs."""
    long = F.col("num_repeats") >= n
    return (
        runs.groupBy(*keys)
        .agg(
            F.sum("num_repeats").cast("bigint").alias("n_rows"),
            F.coalesce(F.sum(F.when(long, F.col("num_repeats"))), F.lit(0)).cast("bigint").alias("n_flagged_rows"),
            F.count_if(long).cast("bigint").alias("n_runs"),
            F.max(F.when(long, F.col("num_repeats"))).cast("bigint").alias("longest_run"),
        )
        .where(F.col("n_runs") > 0)
    )


def first_flagged(runs: DataFrame, n: int = 4, keys: Sequence[str] = SERIES) -> DataFrame:
    """Per series with a long run: ts and value of its earliest flagged row, and
    whether the zero rule hides it (first flagged value equal to 0)."""
    first = F.min_by(F.struct("first_ts", "value"), F.struct("first_ts", "repeat_group"))
    return (
        long_runs(runs, n)
        .groupBy(*keys)
        .agg(first.alias("f"))
        .select(
            *keys,
            F.col("f.first_ts").alias("first_flagged_ts"),
            F.col("f.value").alias("first_flagged_value"),
            F.col("f.value").eqNullSafe(F.lit(0.0)).alias("suppressed"),
        )
    )


def top_series(runs: DataFrame, k: int = 20, keys: Sequence[str] = SERIES) -> DataFrame:
    """The ``k`` series with the longest non-zero run (earliest on ties), ranked."""
    best = (
        runs.where(F.col("value").isNotNull() & (F.col("value") != 0))
        .groupBy(*keys)
        .agg(
            F.min_by(
                F.struct("first_ts", "value", "num_repeats"),
                F.struct((-F.col("num_repeats")).alias("l"), F.col("first_ts"), F.col("repeat_group")),
            ).alias("b")
        )
        .select(*keys, "b.first_ts", "b.value", "b.num_repeats")
    )
    order = [F.desc("num_repeats"), *[F.asc(c) for c in keys]]
    top = best.orderBy(*order).limit(k)
    # Numbered after the limit: the window sees at most k rows.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        *keys,
        "first_ts",
        "value",
        "num_repeats",
    )


def run_invariant_violations(
    flagged: DataFrame, min_repeats: int = 4, keys: Sequence[str] = SERIES, value: str = "attribute_1"
) -> DataFrame:
    """Flagged run groups that break a rule: one value, one length, that many
    rows, and at least ``min_repeats`` rows. A correct detector returns none."""
    checked = flagged.groupBy(*keys, "repeat_group").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.col(value)).alias("n_values"),
        F.count_distinct(F.col("num_repeats")).alias("n_lengths"),
        F.max("num_repeats").alias("_len"),
    )
    bad = (
        (F.col("n_values") != 1)
        | (F.col("n_lengths") != 1)
        | (F.col("n_rows") != F.col("_len"))
        | (F.col("n_rows") < F.lit(min_repeats))
    )
    return checked.where(bad).select(
        *keys,
        "repeat_group",
        F.col("n_rows").cast("bigint"),
        F.col("n_values").cast("bigint"),
        F.col("n_lengths").cast("bigint"),
    )


def fail_on_rows(violations: DataFrame) -> DataFrame:
    """Strict mode: raise if there is any violation, else return the (empty) result.

    Only one row is fetched to decide (``limit(1)``), so nothing large reaches
    the driver.
    """
    first = violations.limit(1).collect()
    if first:
        r = first[0]
        raise ValueError(
            f"run check failed: {r['substation_id']} {r['source_tag']} run {r['repeat_group']} "
            f"has {r['n_rows']} rows, {r['n_values']} values, {r['n_lengths']} lengths"
        )
    return violations
