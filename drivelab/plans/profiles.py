"""Profiles of the drive table and the play feed: summaries, level counts, quantiles.

Exact quartiles use Spark's ``percentile`` aggregate, whose buffer is a map
from distinct value to count; drive-table columns are small whole numbers, so
the buffer stays small however many drives there are, and partial
aggregation merges it map-side.  Quantiles of open-ended quantities use
``percentile_approx`` (a mergeable sketch of bounded size).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivelab.functions.columns import FIELD_POSITION_LABELS, FIRST_PLAY_LEVELS

# Numeric columns of the drive table, in table order (first_series_success is a category).
NUMERIC_DRIVE_COLUMNS = (
    "drive", "drive_start_quarter", "drive_first_downs", "drive_ended_with_score",
    "drive_after_interception", "drive_after_fumble_lost", "drive_after_fourth_down_failed",
    "drive_after_safety", "drive_after_blocked_kick",
    "first_play_yards_gained", "first_play_touchdown", "first_play_safety", "first_play_interception",
    "first_play_fumble_lost",
    "defensive_touchdown_on_drive", "safety_on_drive", "made_field_goal_on_drive", "touchdown_on_drive",
)

STATS = ("min", "q1", "median", "mean", "q3", "max")


def numeric_profile(df: DataFrame, columns: Sequence[str] = NUMERIC_DRIVE_COLUMNS) -> DataFrame:
    """min, interpolated quartiles, mean and max of each column; one row per column.

    Quartiles interpolate linearly between order statistics (position
    (n - 1)p + 1).  One global aggregation computes every statistic, so an
    empty input still yields a row per column, with null statistics.
    """
    def stats(c: str) -> F.Column:
        x = F.col(c).cast("double")
        return F.struct(
            F.percentile(x, [0.0, 0.25, 0.5, 0.75, 1.0]).alias("points"), F.avg(x).alias("mean"),
        ).alias(c)

    wide = df.agg(*[stats(c) for c in columns])
    long = wide.unpivot([], list(columns), "column", "__s")
    points = F.col("__s")["points"]
    return long.select("column", *[
        (F.col("__s")["mean"] if s == "mean" else points[[x for x in STATS if x != "mean"].index(s)]).alias(s) for s in STATS])


def level_counts(df: DataFrame, all_levels: dict, observed: Sequence[str]) -> DataFrame:
    """Rows (column, level, drives).

    ``all_levels`` maps a column to its closed list of levels, each reported
    even with a count of 0; columns in ``observed`` report only the values
    present (cast to text).
    """
    columns = [*all_levels, *observed]
    # One row per combination of levels at most, then one per level.
    combinations = df.groupBy(*[F.col(c).cast("string").alias(c) for c in columns]).agg(F.count(F.lit(1)).alias("drives"))
    counts = combinations.unpivot(["drives"], columns, "column", "level")
    listed = [F.struct(F.lit(c).alias("column"), F.lit(lv).alias("level"), F.lit(0).cast("long").alias("drives"))
              for c, levels in all_levels.items() for lv in levels]
    zeros = df.sparkSession.range(1).select(F.inline(F.array(*listed)))
    known = F.lit(False)
    for c, levels in all_levels.items():
        known = known | ((F.col("column") == c) & F.col("level").isin(*levels))
    return (counts.where(F.col("column").isin(*observed) | known).select("column", "level", "drives").unionByName(zeros)
            .groupBy("column", "level").agg(F.sum("drives").alias("drives")))


def drive_profile_levels(drives: DataFrame) -> DataFrame:
    """Drives per level of each categorical column of the drive table."""
    return level_counts(
        drives,
        {"starting_position": FIELD_POSITION_LABELS, "first_play": FIRST_PLAY_LEVELS},
        ("first_series_success", "BD_drive", "drive_result"),
    )


def approx_quantiles(df: DataFrame, value: str, keys: Sequence[str], probs: Sequence[float],
                     count_name: str, accuracy: int = 1000) -> DataFrame:
    """One row per (keys, p): an approximate quantile of ``value`` and the exact group size.

    The rank error is at most n / accuracy per group.
    """
    agg = df.groupBy(*keys).agg(
        F.percentile_approx(value, list(probs), accuracy).alias("__q"),
        F.count(F.lit(1)).alias(count_name),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("__q").alias("value"))
    return agg.select(*keys, F.inline(pairs), count_name)


def approx_distinct_games_per_season(plays: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct games and (game, drive) pairs per season, with exact play counts."""
    pair = F.when(F.col("drive").isNotNull(), F.struct("game_id", "drive"))
    return plays.groupBy("season").agg(
        F.approx_count_distinct("game_id", rsd).alias("games"),
        F.approx_count_distinct(pair, rsd).alias("drives"),
        F.count(F.lit(1)).alias("plays"),
    )
