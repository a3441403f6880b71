"""Checks of the raw feeds: order keys, copies, drive attributes, typing and schedule.

Every check is a chain of aggregations.  Where a check needs "distinct
rows", rows are first grouped on all their columns (one row per distinct
content, with its multiplicity), which Spark combines map-side; later levels
then work on far fewer rows.  Spark's grouping treats null as equal to null
and NaN as equal to NaN, which is the comparison these checks want.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivelab.config import DEFAULT_EXCLUDED_PLAY_TYPES
from drivelab.functions.columns import field_bucket
from drivelab.operators.joins import sized
from drivelab.session import ensure_checkpoint_dir
from drivelab.sources.schemas import PRO_COLUMNS, PRO_INT_COLUMNS


def _distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct content with its multiplicity ``__c``."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__c"))


def _values_with_null(c: str) -> F.Column:
    """Distinct values of ``c`` in the group, null counting as one more value."""
    return F.count_distinct(c) + F.max(F.col(c).isNull()).cast("long")


def play_order_audit(raw: DataFrame) -> DataFrame:
    """Per game_id: rows, distinct positions, repeated rows, position range, gaps, conflicting positions, seasons."""
    per_seq = _distinct_rows(raw.select(*PRO_COLUMNS)).groupBy("game_id", "play_seq").agg(
        F.sum("__c").alias("__rows"), F.count(F.lit(1)).alias("__versions")
    )
    games = per_seq.groupBy("game_id").agg(
        F.sum("__rows").alias("rows"),
        F.count(F.lit(1)).alias("distinct_seq"),
        F.sum("__versions").alias("__distinct_rows"),
        F.min("play_seq").alias("first_seq"),
        F.max("play_seq").alias("last_seq"),
        F.count_if(F.col("__versions") >= 2).alias("conflicting_seq"),
    )
    seasons = raw.groupBy("game_id").agg(F.count_distinct("season").alias("seasons"))
    return games.join(seasons, "game_id").select(
        "game_id", "rows", "distinct_seq",
        (F.col("rows") - F.col("__distinct_rows")).alias("repeated_rows"),
        "first_seq", "last_seq",
        (F.col("last_seq") - F.col("first_seq") + 1 - F.col("distinct_seq")).alias("gaps"),
        "conflicting_seq", "seasons",
    )


def duplicate_play_rows(raw: DataFrame) -> DataFrame:
    """Play keys delivered more than once: copies, whether all copies agree, and the position kept."""
    latest = F.struct(F.col("ingested_at"), F.col("play_seq"))
    return (
        _distinct_rows(raw.select(*PRO_COLUMNS))
        .groupBy("play_key")
        .agg(
            F.sum("__c").alias("copies"),
            (F.count(F.lit(1)) == 1).alias("identical"),
            F.max_by(F.struct("game_id", "play_seq"), latest).alias("__pos"),
        )
        .where(F.col("copies") >= 2)
        .select("play_key", "copies", "identical", "__pos.game_id", "__pos.play_seq")
    )


def drive_attribute_conflicts(plays: DataFrame) -> DataFrame:
    """(game_id, drive) groups whose drive-level values disagree between plays (null is a value)."""
    return (
        plays.groupBy("game_id", "drive")
        .agg(_values_with_null("drive_first_downs").alias("first_down_values"),
             _values_with_null("drive_ended_with_score").alias("score_values"))
        .where((F.col("first_down_values") >= 2) | (F.col("score_values") >= 2))
    )


def college_drive_start_conflicts(plays: DataFrame) -> DataFrame:
    """College drives whose start distance changes between plays."""
    return (
        plays.withColumn("__b", field_bucket("drive_start_yards_to_goal"))
        .groupBy("drive_id")
        .agg(_values_with_null("drive_start_yards_to_goal").alias("start_values"),
             F.count(F.lit(1)).alias("plays"),
             _values_with_null("__b").alias("buckets"))
        .where(F.col("start_values") >= 2)
    )


def mark_orphans(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Plays with ``orphan_reason``: 'unknown game', 'season mismatch' or null for a scheduled play.

    The schedule has one row per game; Spark broadcasts it only when its
    measured size is under the broadcast threshold, otherwise it shuffles.
    """
    g = games.select(F.col("game_id").alias("__gid"), F.col("season").alias("__gseason"))
    return (
        plays.join(g, plays["game_id"] == g["__gid"], "left")
        .withColumn("orphan_reason",
                    F.when(F.col("__gid").isNull(), "unknown game")
                    .when(~F.col("__gseason").eqNullSafe(F.col("season")), "season mismatch"))
        .drop("__gid", "__gseason")
    )


def orphan_summary(marked: DataFrame) -> DataFrame:
    return (
        marked.where(F.col("orphan_reason").isNotNull())
        .groupBy("game_id", "season")
        .agg(F.count(F.lit(1)).alias("plays"), F.max("orphan_reason").alias("reason"))
    )


def schedule_play_coverage(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Per scheduled game: plays under its key, their distinct drives and arrival span."""
    per_game = plays.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("drive").alias("drives"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    return games.select("game_id", "season", "week").join(per_game, "game_id", "left").select(
        "game_id", "season", "week",
        F.coalesce(F.col("plays"), F.lit(0)).alias("plays"),
        F.coalesce(F.col("drives"), F.lit(0)).alias("drives"),
        "first_ingested_at", "last_ingested_at",
    )


def late_arriving_plays(plays: DataFrame, games: DataFrame, days: int = 7) -> DataFrame:
    """Per season: plays of scheduled games, how many arrived more than ``days`` after kickoff, and the worst delay."""
    g = games.where(F.col("kickoff_at").isNotNull()).select("game_id", "kickoff_at")
    delay_us = F.unix_micros("ingested_at") - F.unix_micros("kickoff_at")
    return (
        plays.select("game_id", "season", "ingested_at").join(g, "game_id", "inner")
        .groupBy("season")
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.count_if(F.col("ingested_at") > F.col("kickoff_at") + F.make_dt_interval(F.lit(days))).alias("late"),
            F.max(F.floor(delay_us / F.lit(86_400_000_000))).alias("max_delay_days"),
        )
        .select("season", "plays", "late", (F.col("late") / F.col("plays")).alias("late_share"),
                "max_delay_days")
    )


def numeric_value_audit(raw: DataFrame, columns: Sequence[str] = PRO_INT_COLUMNS) -> DataFrame:
    """Per stored double column: nulls, NaNs, fractional and infinite values, finite min and max."""
    def stats(c: str) -> F.Column:
        x = F.col(c)
        finite = ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
        return F.struct(
            F.count_if(x.isNull()).alias("null_rows"),
            F.count_if(F.isnan(x)).alias("nan_rows"),
            F.count_if(finite & ((x % 1) != 0)).alias("fractional_rows"),
            F.count_if(~F.isnan(x) & (F.abs(x) == F.lit(float("inf")))).alias("infinite_rows"),
            F.min(F.when(finite, x)).alias("min"),
            F.max(F.when(finite, x)).alias("max"),
        ).alias(c)

    wide = raw.agg(*[stats(c) for c in columns])
    return wide.unpivot([], list(columns), "column", "__s").select("column", "__s.*")


def normalized_play_type(c: F.Column) -> F.Column:
    """Lower case, outer white space removed, runs of spaces and underscores as one '_'."""
    return F.regexp_replace(F.regexp_replace(F.lower(c), r"^\s+|\s+$", ""), r"[ _]+", "_")


def play_type_spelling_report(raw: DataFrame, excluded: Sequence[str] = DEFAULT_EXCLUDED_PLAY_TYPES) -> DataFrame:
    """Every raw play_type spelling, its normal form, whether the study drops it, and its sibling spellings."""
    from pyspark.sql import Window

    counts = raw.groupBy("play_type").agg(F.count(F.lit(1)).alias("rows"))
    norm = normalized_play_type(F.col("play_type"))
    return counts.select(
        "play_type", "rows", norm.alias("normalized"),
        (F.col("play_type").isNull() | F.col("play_type").isin(list(excluded))).alias("excluded"),
    ).withColumn("variants", F.count(F.lit(1)).over(Window.partitionBy("normalized")))


VALIDATION_RULES = ("missing order key", "missing drive", "not a whole number", "conflicting order key")


# Places in the order that several plays claim: up to this many, some 100 MB, are sent to every task.
CONFLICT_ROWS = 2_000_000


def validate_plays(raw: DataFrame, columns: Sequence[str] = PRO_INT_COLUMNS) -> DataFrame:
    """Raw plays with ``rules``: the names of the validation rules each row breaks (empty when valid)."""
    key = ["season", "game_id", "play_seq"]
    ensure_checkpoint_dir(raw.sparkSession)
    rows = raw.select(*PRO_COLUMNS)
    # Two rows differ if their hashes do.  Only hashes are shuffled; they also tell which values are null.
    content = [*PRO_COLUMNS, *(F.col(c).isNull() for c in PRO_COLUMNS)]
    hashes = rows.select(*key, F.xxhash64(*content).alias("__a"), F.xxhash64(F.lit(1), *content).alias("__b"))
    differ = (F.min("__a") != F.max("__a")) | (F.min("__b") != F.max("__b"))
    conflicts = sized(hashes.groupBy(*key).agg(differ.alias("__conflict")).where("__conflict").checkpoint(), CONFLICT_ROWS)
    not_whole = F.lit(False)
    for c in columns:
        x = F.col(c)
        not_whole = not_whole | F.coalesce(~F.isnan(x) & ((F.abs(x) == F.lit(float("inf"))) | ((x % 1) != 0)),
                                           F.lit(False))
    checks = {
        "missing order key": F.col("season").isNull() | F.col("game_id").isNull() | F.col("play_seq").isNull(),
        "missing drive": F.col("drive").isNull() | F.isnan("drive"),
        "not a whole number": not_whole,
        "conflicting order key": F.coalesce(F.col("__conflict"), F.lit(False)),
    }
    rules = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()]),
                     lambda r: r.isNotNull())
    return rows.join(conflicts, key, "left").withColumn("rules", rules).drop("__conflict")


def rule_counts(validated: DataFrame) -> DataFrame:
    return (
        validated.select(F.explode("rules").alias("rule"))
        .groupBy("rule").agg(F.count(F.lit(1)).alias("bad_rows"))
    )
