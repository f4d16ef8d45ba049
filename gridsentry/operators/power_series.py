"""One value per station and quarter-hour: series without holes, and how two of them are related."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridsentry.functions.columns import floor_quarter_hour

SLOT_MINUTES = 15


def slot_means(readings: DataFrame, tags: Sequence[str]) -> DataFrame:
    """``substation_id``, ``slot_start`` and, in a column named after each tag, its mean power in that quarter-hour."""
    rows = readings.where(F.col("attribute_1").isNotNull() & F.col("source_tag").isin(*tags))
    mean = lambda tag: F.avg(F.when(F.col("source_tag") == tag, F.col("attribute_1"))).alias(tag)
    return rows.groupBy("substation_id", floor_quarter_hour("ts").alias("slot_start")).agg(*map(mean, tags))


def gapless_series(means: DataFrame, tags: Sequence[str], max_fill: int = 4) -> DataFrame:
    """``power_mw`` and its ``origin`` for every slot from a station's first to its last.

    A slot takes the first of ``tags`` that has power. Up to ``max_fill`` empty
    slots in a row lie on the line between their neighbours; longer stretches
    stay empty. The window runs over slots, whose number depends on the time
    covered and not on how many feeds or deliveries a station has.
    """
    power = F.coalesce(*[F.col(tag) for tag in tags])
    origin = F.coalesce(*[F.when(F.col(tag).isNotNull(), F.lit(tag)) for tag in tags])
    known = means.select("substation_id", "slot_start", power.alias("power"), origin.alias("tag"))
    after = Window.partitionBy("substation_id").orderBy("slot_start")
    known = known.withColumns({"next_start": F.lead("slot_start").over(after), "next_power": F.lead("power").over(after)})
    steps = F.coalesce(F.timestamp_diff("MINUTE", F.col("slot_start"), F.col("next_start")) / SLOT_MINUTES, F.lit(1)).cast("int")
    slots = known.withColumn("steps", steps).withColumn("step", F.explode(F.sequence(F.lit(0), F.col("steps") - 1)))
    filled = F.col("steps") - 1 <= max_fill
    between = F.col("power") + (F.col("next_power") - F.col("power")) * F.col("step") / F.col("steps")
    return slots.select(
        "substation_id",
        F.timestamp_add("MINUTE", F.col("step") * SLOT_MINUTES, F.col("slot_start")).alias("slot_start"),
        F.when(F.col("step") == 0, F.col("power")).when(filled, between).alias("power_mw"),
        F.when(F.col("step") == 0, F.col("tag")).when(filled, F.lit("interpolated")).otherwise(F.lit("missing")).alias("origin"),
    )


def best_shift(means: DataFrame, first: str, second: str, reach: int = 24, least_pairs: int = 96) -> DataFrame:
    """By how many slots ``second`` runs behind ``first``, and by what factor it is larger, per station.

    Every shift of up to ``reach`` slots is tried; the one whose scaled copy of
    ``first`` leaves the least of ``second`` unexplained is returned. Shifts
    with fewer than ``least_pairs`` pairs of values other than 0 are skipped.
    Values meet inside a sliding window, so the pairs are added up before
    anything is shuffled.
    """
    number = F.timestamp_diff("MINUTE", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("slot_start")) / SLOT_MINUTES
    slots = means.select("substation_id", number.cast("long").alias("slot"), F.col(first).alias("a"), F.col(second).alias("b"))
    around = Window.partitionBy("substation_id").orderBy("slot").rangeBetween(-reach, reach)
    near = F.collect_list(F.when(F.col("b").isNotNull(), F.struct("slot", "b"))).over(around)
    met = slots.withColumn("near", near).where(F.col("a").isNotNull()).select("substation_id", "slot", "a", F.explode("near").alias("other"))
    pairs = met.select("substation_id", "a", "other.b", (F.col("other.slot") - F.col("slot")).cast("int").alias("shift"))
    a, b = F.col("a"), F.col("b")
    sums = pairs.groupBy("substation_id", "shift").agg(
        F.count("*").alias("n_pairs"), F.count_if((a != 0) & (b != 0)).alias("n_live"),
        F.sum(a * b).alias("ab"), F.sum(a * a).alias("aa"), F.sum(b * b).alias("bb"), F.sum((b - a) * (b - a)).alias("apart"),
    )
    factor = F.col("ab") / F.col("aa")
    # What is left of the squares of b after the best multiple of a is taken away.
    left = F.round(F.greatest(1 - factor * F.col("ab") / F.col("bb"), F.lit(0.0)), 6)
    fits = sums.where(F.col("n_live") >= least_pairs).withColumns({"factor": factor, "unexplained": left})
    best = F.min(F.struct("unexplained", F.abs("shift").alias("size"), "shift", "factor", "n_pairs")).alias("best")
    raw = F.max(F.when(F.col("shift") == 0, F.col("apart") / F.col("bb"))).alias("raw_disagreement")
    return fits.groupBy("substation_id").agg(best, raw).select(
        "substation_id",
        (F.col("best.shift") * SLOT_MINUTES).alias("shift_minutes"),
        "best.factor", "best.unexplained", "best.n_pairs", "raw_disagreement",
    )
