"""Column expressions shared by the drive and turnover analyses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ten-yard field-position buckets, labelled by the yards to the end zone they cover.
FIELD_POSITION_LABELS = (
    "1-10", "11-20", "21-30", "31-40", "41-50", "51-60", "61-70", "71-80", "81-90", "91-100",
)

# First-play classes in display order (touchdown is tested third but shown last).
FIRST_PLAY_LEVELS = (
    "safety", "turnover", "loss of yardage", "0-3 yards gained", "4-6 yards gained",
    "7-9 yards gained", "10-29 yards gained", "30-49 yards gained", "50+ yards gained", "touchdown",
)

DRIVE_RESULTS = ("defensive touchdown", "field goal", "no points", "safety", "touchdown")


def whole_number(c: str | Column) -> Column:
    """A stored double as int: NaN and null become null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c).try_cast("int")


def field_bucket(yards: str | Column) -> Column:
    """ceil(yards / 10) when it is 1..10, else null (so 1-10 is bucket 1, 100 is bucket 10)."""
    y = F.col(yards) if isinstance(yards, str) else yards
    b = F.ceil(y / F.lit(10)).cast("int")
    return F.when((b >= 1) & (b <= 10), b)


def field_bucket_label(yards: str | Column) -> Column:
    """The bucket of ``field_bucket`` as its label '1-10' ... '91-100', else null."""
    return F.try_element_at(F.array(*[F.lit(x) for x in FIELD_POSITION_LABELS]), field_bucket(yards))


def sum_or_zero(c: Column) -> Column:
    """Sum skipping nulls; 0 when every value is null."""
    return F.coalesce(F.sum(c), F.lit(0).cast("bigint"))


def sum_or_null(c: Column) -> Column:
    """Sum that is null as soon as one value is null."""
    return F.when(F.count(c) == F.count(F.lit(1)), F.sum(c))


def flag(cond: Column) -> Column:
    """1/0 for a condition, null when three-valued logic gives null."""
    return cond.cast("int")


def ratio(n: Column, d: Column) -> Column:
    """n / d as double, null when d is 0 or null."""
    return F.try_divide(n.cast("double"), d.cast("double"))


def round_ratio_half_even(n: Column, d: Column, places: int = 4) -> Column:
    """Round the exact ratio n/d to ``places`` decimals, exact halves to even.

    Decimal division keeps 18 fraction digits for counts below 1e20, enough to
    decide every tie exactly for any realistic denominator.
    """
    q = F.try_divide(n.cast("decimal(20,0)"), d.cast("decimal(20,0)"))
    return F.bround(q, places).cast("double")


def percent_label(share: Column) -> Column:
    """A share as a percentage with one decimal, e.g. 0.125 -> '12.5%'."""
    return F.format_string("%.1f%%", share * F.lit(100.0))


def level_order(c: str | Column, levels) -> Column:
    """Sort key that puts known levels in their listed order and others last."""
    c = F.col(c) if isinstance(c, str) else c
    pos = F.array_position(F.array(*[F.lit(x) for x in levels]), c)
    return F.when(pos > 0, pos).otherwise(F.lit(len(levels) + 1))
