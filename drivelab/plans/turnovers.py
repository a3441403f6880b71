"""The turnover studies: do drives that start right after a turnover score more?

Pro study: every play is compared with the play before it in file order,
before any filter, so a non-special play between a turnover and the drive's
first offensive snap hides the turnover.  College study: the feed's own
turnover flag is lagged over all rows and summed per drive and start bucket.

Both look at the previous row with ``previous_row``, which scans the whole
ordered table without funnelling it through one task, and both reduce plays
to drives with partial (map-side) aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivelab.functions.columns import field_bucket, ratio, sum_or_null
from drivelab.operators.sequence import packed_order, previous_row


def _turnover() -> F.Column:
    return F.when((F.col("interception") == 1) | (F.col("fumble_lost") == 1), 1).otherwise(0)


# Play columns the pro turnover drives and drive progress read.  The
# previous-row scan checkpoints its rows, where column pruning cannot reach,
# so plays are cut to these first.
TURNOVER_INPUTS = ("play_key", "season", "game_id", "play_seq", "drive", "play_type", "special", "yardline_100",
                   "td_team", "interception", "fumble_lost")

# College columns the college turnover drive table reads.
COLLEGE_TURNOVER_INPUTS = ("play_id", "season", "game_id", "play_seq", "drive_id", "drive_start_yards_to_goal",
                           "turnover", "touchdown")


def with_turnover_flag(plays: DataFrame) -> DataFrame:
    """Typed pro plays (``TURNOVER_INPUTS``) plus ``drive_after_turnover``: the previous row's turnover flag (1/0).

    The previous row is taken over the whole table in (season, game_id,
    play_seq, play_key) order; the very first row gets null.
    """
    p = previous_row(
        plays.select(*TURNOVER_INPUTS).withColumn("__to", _turnover()), ("__to",),
        segment=("season", "game_id"), seq="play_seq", ties=("play_key",), out="__prev",
        position="copy_pos",
    )
    # The flag stays an int (1, 0 or null) until drives are formed, so the
    # per-drive aggregates stay hash aggregates; ``flag_label`` names it.
    # Repeated copies of a play get different flags (the second copy follows
    # the first); the packed order puts the earlier copy first.
    return (
        p.withColumn("drive_after_turnover", F.col("__prev")["__to"])
        .withColumn("__order", packed_order("season", "play_seq", "copy_pos"))
        .drop("__prev", "__to", "copy_pos")
    )


def flag_label(c: F.Column) -> F.Column:
    """'yes' for a turnover flag of 1, 'no' for 0, null otherwise."""
    return F.when(c == 1, "yes").when(c == 0, "no")


def _first_order() -> F.Column:
    return F.col("__order")


def pro_turnover_drives(plays: DataFrame, with_season: bool = False) -> DataFrame:
    """One row per complete pro (game_id, drive) after dropping special-teams plays.

    starting_position is the 1..10 bucket of the first kept play,
    drive_after_turnover that play's flag, touchdown the kept plays with a
    scoring team.  ``with_season`` adds the season of the first kept play.
    """
    order = _first_order()
    kept = with_turnover_flag(plays).where(F.col("special") == 0)
    extra = [F.min_by("season", order).alias("season")] if with_season else []
    cols = ["game_id", "drive", "starting_position", "drive_after_turnover", "touchdown"]
    return (
        kept.groupBy("game_id", "drive")
        .agg(
            *extra,
            F.min_by("yardline_100", order).alias("__y0"),
            F.min_by("drive_after_turnover", order).alias("drive_after_turnover"),
            F.count("td_team").alias("touchdown"),
        )
        .withColumn("starting_position", field_bucket("__y0"))
        .withColumn("drive_after_turnover", flag_label(F.col("drive_after_turnover")))
        .dropna(how="any", subset=cols)
        .select(*cols, *(["season"] if with_season else []))
    )


def pro_turnover_drive_table(plays: DataFrame) -> DataFrame:
    return pro_turnover_drives(plays)


def _rates(drives: DataFrame, *keys: str) -> DataFrame:
    return drives.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("drives"), F.avg("touchdown").alias("td_percentage")
    )


def turnover_touchdown_rate(drives: DataFrame) -> DataFrame:
    """Mean touchdowns per drive by cohort and start bucket (a mean of counts, not clamped)."""
    return _rates(drives, "drive_after_turnover", "starting_position").drop("drives")


def turnover_touchdown_rate_by_season(plays: DataFrame) -> DataFrame:
    """As ``turnover_touchdown_rate``, split by the season of each drive's first kept play."""
    return _rates(pro_turnover_drives(plays, with_season=True),
                  "season", "drive_after_turnover", "starting_position")


def college_turnover_drive_table(plays: DataFrame) -> DataFrame:
    """Per college (drive_id, start bucket): plays that followed a turnover, and touchdowns.

    The start bucket is taken on every row, so a drive whose start distance
    changes part-way splits into several groups.  A sum with any null is null
    and the group is dropped.
    """
    p = previous_row(
        plays.select(*COLLEGE_TURNOVER_INPUTS), ("turnover",), segment=("season", "game_id"), seq="play_seq",
        ties=("play_id",), out="__prev"
    )
    return (
        p.withColumn("starting_position", field_bucket("drive_start_yards_to_goal"))
        .groupBy("drive_id", "starting_position")
        .agg(
            sum_or_null(F.col("__prev")["turnover"]).alias("drive_after_turnover"),
            sum_or_null(F.col("touchdown")).alias("touchdown"),
        )
        .dropna(how="any")
    )


def _college_cohorts(drives: DataFrame) -> DataFrame:
    return drives.where(F.col("drive_after_turnover").isin(0, 1))


def college_turnover_touchdown_rate(drives: DataFrame) -> DataFrame:
    """Mean touchdowns per college drive by start bucket, after exactly one turnover versus none."""
    return _rates(_college_cohorts(drives), "drive_after_turnover", "starting_position").drop("drives")


def drive_progress(plays: DataFrame) -> DataFrame:
    """Share of the distance to the end zone each pro drive covered on passes and runs.

    A drive with one touchdown counts as 1; otherwise (first - last yard line)
    / first.  The turnover flag is that of the drive's first pass or run.
    """
    order = _first_order()
    kept = with_turnover_flag(plays).where(F.col("play_type").isin("pass", "run"))
    d = kept.groupBy("game_id", "drive").agg(
        F.min_by("yardline_100", order).alias("drive_yards_to_go"),
        F.max_by("yardline_100", order).alias("drive_final_yard_line"),
        F.min_by("drive_after_turnover", order).alias("drive_after_turnover"),
        F.count("td_team").alias("touchdown"),
    )
    togo, last = F.col("drive_yards_to_go"), F.col("drive_final_yard_line")
    return d.select(
        "game_id", "drive", "drive_yards_to_go", "drive_final_yard_line",
        F.when(F.col("touchdown") == 1, F.lit(1.0))
        .otherwise(ratio(togo - last, F.when(togo != 0, togo)))
        .alias("drive_percent_yards_gained"),
        flag_label(F.col("drive_after_turnover")).alias("drive_after_turnover"), "touchdown",
        field_bucket(togo).alias("decile"),
    )


def mean_drive_progress(progress: DataFrame) -> DataFrame:
    """Mean share of distance covered per drive by start decile and turnover cohort."""
    return (
        progress.dropna(subset=["decile", "drive_after_turnover", "drive_percent_yards_gained"])
        .groupBy("decile", "drive_after_turnover")
        .agg(F.count(F.lit(1)).alias("drives"), F.avg("drive_percent_yards_gained").alias("mean_progress"))
    )


def combined_league_turnover_rates(pro_drives: DataFrame, college_drives: DataFrame) -> DataFrame:
    """Pro and college touchdown rates after turnovers together, by league, cohort and start bucket.

    A college drive after exactly one turnover lines up with a pro drive
    flagged 'yes'; none with 'no'.
    """
    pro = _rates(pro_drives, "drive_after_turnover", "starting_position").select(
        F.lit("pro").alias("league"), F.col("drive_after_turnover").alias("cohort"),
        "starting_position", "drives", "td_percentage",
    )
    college = _rates(_college_cohorts(college_drives), "drive_after_turnover", "starting_position").select(
        F.lit("college").alias("league"),
        F.when(F.col("drive_after_turnover") == 1, "yes").otherwise("no").alias("cohort"),
        "starting_position", "drives", "td_percentage",
    )
    return pro.unionByName(college)
