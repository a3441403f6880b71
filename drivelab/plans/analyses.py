"""Cohort comparisons over the drive table.

Each function takes the classified drive table and returns a small result
table.  They all follow one plan shape: a partial/final aggregation on a few
low-cardinality keys (cohort, bucket, class), then a window over the already
aggregated cells to turn counts into shares.  The play rows are never
shuffled again; the windows see at most a few hundred rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drivelab.functions.columns import (
    DRIVE_RESULTS, FIELD_POSITION_LABELS, FIRST_PLAY_LEVELS, level_order, percent_label, ratio,
    round_ratio_half_even,
)

COHORTS = ("BD_Drive", "NBD_Drive")

# Display order of each categorical column in published tables.
LEVELS = {
    "starting_position": FIELD_POSITION_LABELS,
    "first_play": FIRST_PLAY_LEVELS,
    "BD_drive": COHORTS,
    "drive_result": DRIVE_RESULTS,
}


def in_display_order(df: DataFrame, *keys: str) -> DataFrame:
    """Sort a small result table by its keys, categories in their display order.

    Only for final tables of a few hundred rows (their keys are closed
    categories); they are sorted in one partition, which skips the sampling
    job a range-partitioned sort would run.  Large tables stay unsorted.
    """
    return df.coalesce(1).sortWithinPartitions(
        *[level_order(k, LEVELS[k]) if k in LEVELS else F.col(k) for k in keys]
    )


def share_within(counts: DataFrame, parent: Sequence[str], n: str = "count", out: str = "share") -> DataFrame:
    """Add ``out`` = n / sum(n) over the rows sharing the ``parent`` keys."""
    w = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
    return counts.withColumn(out, ratio(F.col(n), F.sum(n).over(w)))


def first_play_distribution(drives: DataFrame) -> DataFrame:
    """Share of each first-play class within each cohort, with a percent label."""
    counts = drives.groupBy("BD_drive", "first_play").count()
    out = (
        share_within(counts, ["BD_drive"], out="prop")
        .withColumn("label", percent_label(F.col("prop")))
        .select("BD_drive", "first_play", "count", "prop", "label")
    )
    return in_display_order(out, "BD_drive", "first_play")


def first_play_by_position(drives: DataFrame) -> DataFrame:
    """Per starting bucket and first-play class, each cohort's share side by side.

    The share is normalised within (bucket, cohort).  A cohort seen in the
    bucket but not with this class gets 0; a cohort absent from the bucket
    gets null.  Shares are rounded to 4 places, exact halves to even.
    """
    # One aggregation of the drives; the bucket totals come from a window over
    # the pivoted cells, so the drive table is computed once.
    wide = drives.groupBy("starting_position", "first_play").pivot("BD_drive", list(COHORTS)).count()
    in_bucket = Window.partitionBy("starting_position")
    out = wide.select(
        "starting_position", "first_play",
        *[
            round_ratio_half_even(
                F.coalesce(F.col(c), F.lit(0)),
                F.sum(F.coalesce(F.col(c), F.lit(0))).over(in_bucket),
            ).alias(c)
            for c in COHORTS
        ],
    )
    return in_display_order(out, "starting_position", "first_play")


def first_series_success_rate(drives: DataFrame) -> DataFrame:
    """First-series success rate per (bucket, cohort), cells with a success only."""
    counts = drives.groupBy("starting_position", "BD_drive", "first_series_success").count()
    out = (
        share_within(counts, ["starting_position", "BD_drive"], out="success_rate")
        .where(F.col("first_series_success") == 1)
        .select("starting_position", "BD_drive", "first_series_success", "count", "success_rate")
    )
    return in_display_order(out, "starting_position", "BD_drive")


def first_series_success_with_zeros(drives: DataFrame) -> DataFrame:
    """First-series success rate per (bucket, cohort), zero where none succeeded."""
    return (
        drives.groupBy("starting_position", "BD_drive")
        .agg(F.count(F.lit(1)).alias("drives"),
             F.count_if(F.col("first_series_success") == 1).alias("successes"))
        .withColumn("success_rate", ratio(F.col("successes"), F.col("drives")))
    )


def drive_result_distribution(drives: DataFrame) -> DataFrame:
    """Share of each drive result within each cohort."""
    counts = drives.groupBy("BD_drive", "drive_result").count()
    out = share_within(counts, ["BD_drive"], out="success_rate").select(
        "BD_drive", "drive_result", "count", "success_rate"
    )
    return in_display_order(out, "BD_drive", "drive_result")


def start_position_distribution(drives: DataFrame) -> DataFrame:
    """Share of each starting field position within each cohort."""
    counts = drives.groupBy("BD_drive", "starting_position").count()
    return share_within(counts, ["BD_drive"]).select("BD_drive", "starting_position", "count", "share")


def drive_results_by_position(drives: DataFrame) -> DataFrame:
    """Drive-result shares per cohort within each starting field position."""
    counts = drives.groupBy("starting_position", "BD_drive", "drive_result").count()
    return share_within(counts, ["starting_position", "BD_drive"])


def drive_results_by_season(drives: DataFrame) -> DataFrame:
    """Drive-result shares per cohort and season; needs the drive's ``season`` column."""
    counts = drives.groupBy("season", "BD_drive", "drive_result").count()
    return share_within(counts, ["season", "BD_drive"])


def first_play_type_mix(drives: DataFrame) -> DataFrame:
    """Share of each first-play type per cohort; needs the drive's ``play_type`` column."""
    counts = drives.groupBy("BD_drive", "play_type").count()
    return share_within(counts, ["BD_drive"])


def cohort_lift(drives: DataFrame, hit: F.Column, keys: Sequence[str] = ()) -> DataFrame:
    """Rate of ``hit`` among BD and NBD drives, their sample sizes and the ratio of the rates.

    Without keys the result is one row, also for an empty input.  Rates are
    null when their cohort is empty; lift is null when the NBD rate is null or 0.
    """
    bd = F.col("BD_drive") == "BD_Drive"
    nbd = F.col("BD_drive") == "NBD_Drive"
    counts = drives.groupBy(*keys).agg(
        F.count_if(bd).alias("bd_drives"),
        F.count_if(nbd).alias("nbd_drives"),
        F.count_if(bd & hit).alias("bd_hits"),
        F.count_if(nbd & hit).alias("nbd_hits"),
    )
    return counts.withColumns({
        "bd_rate": ratio(F.col("bd_hits"), F.col("bd_drives")),
        "nbd_rate": ratio(F.col("nbd_hits"), F.col("nbd_drives")),
    }).withColumn("lift", ratio(F.col("bd_rate"), F.col("nbd_rate"))).select(
        *keys, "bd_drives", "nbd_drives", "bd_hits", "nbd_hits", "bd_rate", "nbd_rate", "lift"
    )


SCORING_RESULTS = ("touchdown", "field goal")


def scoring_hit(outcomes: Sequence[str] = SCORING_RESULTS) -> F.Column:
    """A drive whose result is one of ``outcomes``."""
    return F.col("drive_result").isin(list(outcomes))


def trigger_type_outcomes(drives: DataFrame) -> DataFrame:
    """Drive-result shares per kind of big defensive play (a drive can count for several)."""
    from drivelab.config import TRIGGERS

    kinds = F.explode(F.array(*[
        F.when(F.col(f"drive_after_{t}") == 1, F.lit(t)) for t in TRIGGERS
    ]))
    counts = (
        drives.select(kinds.alias("trigger"), "drive_result")
        .where(F.col("trigger").isNotNull())
        .groupBy("trigger", "drive_result").count()
    )
    return share_within(counts, ["trigger"])


# Two-sided 95% normal quantile.
Z_95 = 1.959963984540054


def trigger_lift_intervals(drives: DataFrame, hit: F.Column | None = None, z: float = Z_95) -> DataFrame:
    """Scoring lift of each kind of big defensive play over drives after none, with an interval.

    A drive counts for every kind whose trigger count is exactly 1 (as in
    the cohort rule); the comparison group is the NBD drives.  The interval
    is the log-scale interval of a ratio of two proportions,
    ``lift * exp(+-z * sqrt(1/a - 1/n1 + 1/c - 1/n2))``, null when either
    group has no hits.  All counts come from one aggregate over the drive
    table, so the rows are scanned once and only one partial row per task
    is shuffled.
    """
    from drivelab.config import TRIGGERS

    hit = scoring_hit() if hit is None else hit
    nbd = F.col("BD_drive") == "NBD_Drive"
    aggs = [F.count_if(nbd).alias("nbd_drives"), F.count_if(nbd & hit).alias("nbd_hits")]
    for t in TRIGGERS:
        after = F.col(f"drive_after_{t}") == 1
        aggs += [F.count_if(after).alias(f"__n_{t}"), F.count_if(after & hit).alias(f"__y_{t}")]
    kinds = F.inline(F.array(*[
        F.struct(F.lit(i).alias("__i"), F.lit(t).alias("trigger"),
                 F.col(f"__n_{t}").alias("drives"), F.col(f"__y_{t}").alias("hits"))
        for i, t in enumerate(TRIGGERS)
    ]))
    a, n1, c, n2 = (F.col(x).cast("double") for x in ("hits", "drives", "nbd_hits", "nbd_drives"))
    log_se = F.sqrt(F.lit(1.0) / a - F.lit(1.0) / n1 + F.lit(1.0) / c - F.lit(1.0) / n2)
    both_hit = (F.col("hits") > 0) & (F.col("nbd_hits") > 0)
    out = (
        drives.agg(*aggs)
        .select("nbd_drives", "nbd_hits", kinds)
        .withColumns({"rate": ratio(F.col("hits"), F.col("drives")),
                      "nbd_rate": ratio(F.col("nbd_hits"), F.col("nbd_drives"))})
        .withColumn("lift", ratio(F.col("rate"), F.col("nbd_rate")))
        .withColumns({"lift_low": F.when(both_hit, F.col("lift") * F.exp(-F.lit(z) * log_se)),
                      "lift_high": F.when(both_hit, F.col("lift") * F.exp(F.lit(z) * log_se))})
    )
    return out.orderBy("__i").select(
        "trigger", "drives", "hits", "rate", "nbd_drives", "nbd_hits", "nbd_rate", "lift", "lift_low", "lift_high"
    )


def bd_share_by_season(drives: DataFrame) -> DataFrame:
    """Study drives per season and the share after a big defensive play; needs ``season``."""
    return (
        drives.groupBy("season")
        .agg(F.count(F.lit(1)).alias("drives"), F.count_if(F.col("BD_drive") == "BD_Drive").alias("bd_drives"))
        .withColumn("bd_share", ratio(F.col("bd_drives"), F.col("drives")))
    )


def game_drive_summary(drives: DataFrame) -> DataFrame:
    """Per game: study drives, big-play drives and how the drives ended."""
    r = F.col("drive_result")
    return drives.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("drives"),
        F.count_if(F.col("BD_drive") == "BD_Drive").alias("bd_drives"),
        F.count_if(r == "touchdown").alias("touchdowns"),
        F.count_if(r == "field goal").alias("field_goals"),
        F.count_if(r == "defensive touchdown").alias("defensive_touchdowns"),
        F.count_if(r == "safety").alias("safeties"),
        F.count_if(r == "no points").alias("no_points"),
    )


def position_adjusted_results(drives: DataFrame) -> DataFrame:
    """Drive-result shares per cohort, reweighted to one shared field-position mix.

    Only buckets holding drives of both cohorts take part.  Each bucket
    weighs by its share of the drives in those buckets; within a bucket a
    result's rate is its share of the cohort's drives there (0 when absent).
    """
    from drivelab.functions.columns import DRIVE_RESULTS

    cells = drives.groupBy("starting_position", "BD_drive", "drive_result").count()
    in_bucket = Window.partitionBy("starting_position")
    in_cohort = Window.partitionBy("starting_position", "BD_drive")
    shared = (
        cells.withColumn("__cohorts", F.size(F.collect_set("BD_drive").over(in_bucket)))
        .where(F.col("__cohorts") == len(COHORTS))
        .withColumn("__bucket_n", F.sum("count").over(in_bucket))
        .withColumn("__rate", ratio(F.col("count"), F.sum("count").over(in_cohort)))
        .withColumn("__w", ratio(F.col("__bucket_n"), F.sum("count").over(Window.partitionBy(F.lit(0)))))
    )
    wide = shared.groupBy("BD_drive").pivot("drive_result", list(DRIVE_RESULTS)).agg(
        F.sum(F.col("__w") * F.col("__rate"))
    )
    long = wide.unpivot("BD_drive", list(DRIVE_RESULTS), "drive_result", "adjusted_rate")
    seen = F.max(F.col("adjusted_rate").isNotNull()).over(Window.partitionBy("drive_result"))
    return (
        long.withColumn("__seen", seen).where(F.col("__seen"))
        .select("BD_drive", "drive_result", F.coalesce(F.col("adjusted_rate"), F.lit(0.0)).alias("adjusted_rate"))
    )


# Points the offense's side gains for each drive result: a touchdown with its
# conversion counted as 7, a field goal 3, a safety or defensive touchdown
# counted against the offense.
RESULT_POINTS = {"touchdown": 7, "field goal": 3, "no points": 0, "safety": -2, "defensive touchdown": -7}


def points_per_drive(drives: DataFrame) -> DataFrame:
    """Mean points per drive by cohort and starting bucket, with the number of drives."""
    points = F.try_element_at(
        F.create_map(*[x for k, v in RESULT_POINTS.items() for x in (F.lit(k), F.lit(v))]), F.col("drive_result")
    )
    out = drives.groupBy("BD_drive", "starting_position").agg(
        F.count(F.lit(1)).alias("drives"), F.avg(points).alias("points_per_drive")
    )
    return in_display_order(out, "BD_drive", "starting_position")
