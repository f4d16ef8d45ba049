"""Scalar column expressions shared by every detector.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Source tags that the discrepancy detector compares: SCADA and revenue meter.
SCADA_TAG = "PSS_SCADA_CLT"
METER_TAG = "PSS_METER_RES"

# Energy type that the discrepancy detector and the night mask apply to.
SOLAR = "SOLAR"

# Solar night bounds, inclusive on both sides, as time of day.
NIGHT_START = "06:30:00"
NIGHT_END = "17:45:00"

# Added to the SCADA value before dividing, so a zero reading still scores.
PCT_EPSILON = 0.00001


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; Spark treats NaN as equal to NaN, which would glue runs."""
    c = col_of(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def round2(c: str | Column) -> Column:
    """Round to 2 decimals the way binary floating point does it.

    ``x * 100`` is rounded to the nearest integer with ties to even and divided
    by 100, so 0.125 gives 0.12 and 1.015 gives 1.01 (Spark's ``round`` and
    ``bround`` differ on those).
    """
    return F.rint(col_of(c) * F.lit(100.0)) / F.lit(100.0)


def percent_difference(scada: str | Column, meter: str | Column) -> Column:
    """Absolute SCADA-meter difference as a percent of SCADA.

    ``round2(|s - m| / (s + 1e-5)) * 100``, in that order, so the float residue
    of the last multiplication is kept (0.29 gives 28.999999999999996). The
    result is NULL when the denominator is exactly 0.
    """
    s, m = col_of(scada), col_of(meter)
    return round2(F.try_divide(F.abs(s - m), s + F.lit(PCT_EPSILON))) * F.lit(100.0)


def time_of_day(ts: str | Column) -> Column:
    """Time of day to the microsecond as a fixed-width string."""
    return F.date_format(col_of(ts), "HH:mm:ss.SSSSSS")


def is_night(ts: str | Column, start: str = NIGHT_START, end: str = NIGHT_END) -> Column:
    """True at or before ``start`` and at or after ``end`` (both ``HH:mm:ss``)."""
    tod = time_of_day(ts)
    return (tod <= F.lit(start + ".000000")) | (tod >= F.lit(end + ".000000"))


def is_solar_night(
    ts: str | Column = "ts",
    energy_type: str | Column = "energy_type",
    start: str = NIGHT_START,
    end: str = NIGHT_END,
) -> Column:
    """Night rows of stations whose energy type is exactly ``SOLAR``.

    Uses a null-safe equality, so rows with an unknown type are never night.
    """
    return col_of(energy_type).eqNullSafe(F.lit(SOLAR)) & is_night(ts, start, end)


def hours_before(ts: str | Column, hours: int | str | Column) -> Column:
    """``ts`` minus a whole number of hours, as a timestamp of the same type."""
    h = F.lit(hours) if isinstance(hours, int) else col_of(hours)
    return col_of(ts) - F.make_dt_interval(F.lit(0), h.cast("int"))


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Whole minutes from ``start`` to ``end``, rounded down."""
    secs = F.timestamp_diff("SECOND", col_of(start), col_of(end))
    return F.floor(secs / F.lit(60)).cast("bigint")


_EPOCH = "1970-01-01 00:00:00"


def truncate_seconds(ts: str | Column, seconds: int) -> Column:
    """``ts`` truncated down to a multiple of ``seconds`` since the epoch.

    Works on zone-less timestamps without a detour through the session time
    zone (``date_trunc`` would return a zoned timestamp).
    """
    epoch = F.lit(_EPOCH).cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", epoch, col_of(ts))
    step = F.lit(seconds * 1_000_000)
    return F.timestamp_add("MICROSECOND", F.floor(micros / step) * step, epoch)


def floor_quarter_hour(ts: str | Column) -> Column:
    """``ts`` truncated down to its 15-minute slot."""
    return truncate_seconds(ts, 15 * 60)


def floor_hour(ts: str | Column) -> Column:
    return truncate_seconds(ts, 3600)


def floor_day(ts: str | Column) -> Column:
    return truncate_seconds(ts, 86400)


def two_decimal_text(c: str | Column) -> Column:
    """Text of a value already rounded to 2 decimals, shortest form with a point.

    ``20.0``, ``14.5`` and ``14.25``; plain digits even for large values.
    """
    text = F.format_string("%.2f", col_of(c))
    return F.regexp_replace(text, r"(\.\d)0$", "$1")


def null_safe_string(c: str | Column) -> Column:
    """NULL becomes the empty string, for titles and labels."""
    return F.coalesce(col_of(c), F.lit(""))
