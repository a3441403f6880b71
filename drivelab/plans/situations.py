"""What a play's situation or a drive's origin is worth: expected points, ball sources, fading lifts, streaks.

These look further than one play back: to the next score at any distance, to
the last play of some kind, or to a play's place in its drive.  The feed's
placeholder game can hold a large share of all rows, so each of these goes
through the block-wise scans of ``drivelab.operators.sequence``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drivelab.config import StudyConfig
from drivelab.functions.columns import field_bucket_label, ratio
from drivelab.operators.sequence import nearest_row, numbered_rows
from drivelab.plans import drives as D

TOUCHDOWN_POINTS, FIELD_GOAL_POINTS, SAFETY_POINTS = 7, 3, 2

# How the offense can have got the ball, in the order in which the play before tells it.
BALL_SOURCES = ("interception", "fumble", "downs", "blocked kick", "kickoff", "punt", "field_goal", "other")

# Rows that are no plays: they stand between a change of possession and the first snap.
NO_PLAYS = ("no play", "no_play")

FIRST_CALLS = ("deep pass", "other pass", "run", "other")


def _scrimmage() -> Column:
    return F.col("play_type").isin("pass", "run")


def _score() -> tuple[Column, Column]:
    """Points that a play scores (null if none), and the team that gets them."""
    c = F.col
    made, safety = c("field_goal_result") == "made", c("safety") == 1
    points = F.when(c("td_team").isNotNull(), TOUCHDOWN_POINTS).when(made, FIELD_GOAL_POINTS).when(safety, SAFETY_POINTS)
    return points, F.when(c("td_team").isNotNull(), c("td_team")).when(made, c("posteam")).when(safety, c("defteam"))


def next_scores(plays: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each play once, with ``value``: the points of the next score in its half, negative if the other team gets them.

    A play that scores is its own next score.  ``value`` is 0 if nobody scores again before the half ends.
    ``keep`` names more play columns that stay.
    """
    c, (points, scorer) = F.col, _score()
    half = ("season", "game_id", "game_half")
    seen = nearest_row(
        plays.select(*half, "play_seq", "play_key", "play_type", "down", "yardline_100", "posteam", *keep,
                     points.alias("points"), scorer.alias("scorer")),
        ("points", "scorer"), segment=half, within=half, seq="play_seq", ties=("play_key",),
        where=c("points").isNotNull(), following=True, itself=True, out="next", copy="again")
    gets_it = c("next")["scorer"] == c("posteam")
    value = F.when(c("next").isNull(), 0).when(gets_it, c("next")["points"]).otherwise(-c("next")["points"])
    return seen.where(~c("again")).withColumn("value", value).drop("again", "next", "points", "scorer")


def _valued() -> Column:
    """Whether a play of ``next_scores`` tells what its situation is worth."""
    return _scrimmage() & F.col("down").isNotNull() & F.col("posteam").isNotNull() & field_bucket_label("yardline_100").isNotNull()


def expected_points(plays: DataFrame) -> DataFrame:
    """Mean value of the next score by down and field position, over passes and runs."""
    return (next_scores(plays).where(_valued()).groupBy("down", field_bucket_label("yardline_100").alias("field_position"))
            .agg(F.count(F.lit(1)).alias("plays"), F.avg("value").alias("expected_points")))


def big_play_value(plays: DataFrame) -> DataFrame:
    """What each kind of big defensive play is worth to the defense: the situation before and after it, and the next score.

    Punts are listed for comparison.  All values are points for the team on defense.
    """
    c = F.col
    kind = F.when(c("safety") == 1, "safety")
    for column in ("interception", "fumble_lost", "fourth_down_failed"):
        kind = kind.when((c("touchdown") == 0) & (c(column) == 1), column)
    kind = (kind.when((c("touchdown") == 0) & ((c("field_goal_result") == "blocked") | (c("punt_blocked") == 1)), "blocked_kick")
            .when((c("touchdown") == 0) & (c("play_type") == "punt"), "punt"))
    half = ("season", "game_id", "game_half")
    scored = next_scores(plays.withColumn("kind", kind), keep=("defteam", "kind")).withColumn(
        "field_position", field_bucket_label("yardline_100"))
    seen = nearest_row(scored, ("down", "field_position", "posteam", "value"), segment=half, within=half, seq="play_seq",
                       ties=("play_key",), where=_valued(), following=True, out="then")
    # One row per down and field position.
    worth = expected_points(plays).select("down", "field_position", "expected_points")
    big = (seen.where(c("kind").isNotNull()).select("kind", "defteam", "posteam", "down", "field_position", "then",
                                                    c("then.down").alias("then_down"), c("then.field_position").alias("then_position"))
           .join(worth, ["down", "field_position"], "left")
           .join(worth.toDF("then_down", "then_position", "then_points"), ["then_down", "then_position"], "left"))

    def ours(value: Column, posteam: Column) -> Column:
        return F.when(posteam == c("defteam"), value).otherwise(-value)

    return big.groupBy("kind").agg(
        F.count(F.lit(1)).alias("plays"), F.avg(ours(c("expected_points"), c("posteam"))).alias("value_before"),
        F.avg(ours(c("then_points"), c("then.posteam"))).alias("value_after"),
        F.avg(ours(c("then.value"), c("then.posteam"))).alias("next_score"))


def drive_ball_sources(plays: DataFrame, cfg: StudyConfig = StudyConfig()) -> DataFrame:
    """Per (game_id, drive): how the offense got the ball, told by the last real play before the drive's first."""
    c = F.col
    level = {name: i for i, name in enumerate(BALL_SOURCES)}
    source = (F.when(c("interception") == 1, level["interception"]).when(c("fumble_lost") == 1, level["fumble"])
              .when(c("fourth_down_failed") == 1, level["downs"])
              .when((c("field_goal_result") == "blocked") | (c("punt_blocked") == 1), level["blocked kick"]))
    for kick in ("kickoff", "punt", "field_goal"):
        source = source.when(c("play_type") == kick, level[kick])
    game = ("season", "game_id")
    seen = nearest_row(
        plays.select(*game, "play_seq", "play_key", "drive", "game_half", "play_type",
                     source.otherwise(level["other"]).alias("source")),
        ("source",), segment=game, within=game, seq="play_seq", ties=("play_key",),
        where=c("play_type").isNotNull() & ~c("play_type").isin(*NO_PLAYS), out="before", copy="again")
    # A repeated row follows its own copy, which isn't the play before it.
    seen = seen.where(~c("again"))
    first = F.min_by(F.coalesce(c("before")["source"], F.lit(level["other"])), D.play_order())
    return (D.eligible_plays(seen, cfg).where(c("drive").isNotNull()).groupBy("game_id", "drive").agg(first.alias("source"))
            .select("game_id", "drive", F.element_at(F.array(*map(F.lit, BALL_SOURCES)), c("source") + 1).alias("ball_source")))


def drive_success_by_ball_source(plays: DataFrame, cfg: StudyConfig = StudyConfig()) -> DataFrame:
    """Success of study drives by how the offense got the ball and where it started."""
    scored = F.col("drive_result").isin("touchdown", "field goal")
    return (D.drive_table(plays, cfg).join(drive_ball_sources(plays, cfg), ["game_id", "drive"])
            .groupBy("ball_source", "starting_position")
            .agg(F.count(F.lit(1)).alias("drives"), F.avg("first_series_success").alias("first_series_rate"),
                 F.avg(scored.cast("int")).alias("scoring_rate")))


def gain_by_play_number(plays: DataFrame, cfg: StudyConfig = StudyConfig()) -> DataFrame:
    """Mean gain and conversion rate of the first, second ... pass or run of study drives, by cohort."""
    drives = D.drive_table(plays, cfg).select(*D.DRIVE_KEYS, "BD_drive")
    kept = D.qualifying_plays_full(plays, cfg).where(_scrimmage()).select(
        *D.DRIVE_KEYS, "season", "play_seq", "play_key", "yards_gained", "ydstogo")
    numbered = numbered_rows(kept.join(drives, list(D.DRIVE_KEYS)), [*D.DRIVE_KEYS, "BD_drive"], order=["season"],
                             seq="play_seq", ties=["play_key"], out="play_number")
    converted = F.col("yards_gained") >= F.col("ydstogo")
    return numbered.groupBy("BD_drive", F.col("play_number").cast("int").alias("play_number")).agg(
        F.count(F.lit(1)).alias("plays"), F.avg("yards_gained").alias("mean_gain"),
        F.avg(converted.cast("int")).alias("conversion_rate"))


def offensive_drives(plays: DataFrame, **start: Column) -> DataFrame:
    """Per (season, game_id, drive) with a pass or run: the team of the first one and whether the drive ``scored``.

    ``start`` names further values of that first play.  Drives of unknown team or end are left out.
    """
    order = D.play_order()
    return (plays.where(_scrimmage() & F.col("drive").isNotNull()).groupBy("season", "game_id", "drive")
            .agg(F.min_by("posteam", order).alias("team"), F.min_by(F.col("drive_ended_with_score") == 1, order).alias("scored"),
                 *[F.min_by(value, order).alias(name) for name, value in start.items()])
            .dropna(subset=["team", "scored"]))


def team_scoring_streaks(plays: DataFrame) -> DataFrame:
    """Per season and team: how often a drive scores after the team's drive before it scored, and after it didn't."""
    drives = offensive_drives(plays)
    # One row per drive number is left, so even the placeholder game is a small group here.
    before = F.lag("scored").over(Window.partitionBy("season", "game_id", "team").orderBy("drive"))
    scored = F.col("scored")
    counted = drives.withColumn("before", before).where(F.col("before").isNotNull()).groupBy("season", "team").agg(
        F.count_if("before").alias("after_score"), F.count_if(~F.col("before")).alias("after_no_score"),
        F.count_if(F.col("before") & scored).alias("both"), F.count_if(~F.col("before") & scored).alias("only"))
    return counted.select("season", "team", "after_score", "after_no_score",
                          ratio(F.col("both"), F.col("after_score")).alias("rate_after_score"),
                          ratio(F.col("only"), F.col("after_no_score")).alias("rate_after_no_score"))


def first_play_touchdown_gap(plays: DataFrame, cfg: StudyConfig = StudyConfig()) -> DataFrame:
    """The cohorts' difference in first-play touchdowns, split into other calls and more success with the same ones.

    For each kind of call, ``call_effect`` is what its more frequent use adds to the difference and
    ``success_effect`` what its higher touchdown rate adds.
    """
    c = F.col
    deep = F.contains(F.lower("desc"), F.lit("pass deep"))
    call = (F.when(c("play_type") == "pass", F.when(deep, 0).otherwise(1)).when(c("play_type") == "run", 2).otherwise(3))
    drives = D.drive_table(plays.withColumn("call", call), cfg, {"call": F.min_by("call", F.col(D.ORDER))}, keep=("call",))
    bd, touchdown = c("BD_drive") == "BD_Drive", c("first_play") == "touchdown"
    counts = drives.groupBy("call").agg(
        F.count_if(bd).alias("bd"), F.count_if(bd & touchdown).alias("bd_td"),
        F.count_if(~bd).alias("nbd"), F.count_if(~bd & touchdown).alias("nbd_td"))
    # Four rows at most.
    all_calls = Window.partitionBy(F.lit(0))
    rates = counts.select(
        F.element_at(F.array(*map(F.lit, FIRST_CALLS)), c("call") + 1).alias("call"),
        ratio(c("bd"), F.sum("bd").over(all_calls)).alias("bd_share"), ratio(c("bd_td"), c("bd")).alias("bd_rate"),
        ratio(c("nbd"), F.sum("nbd").over(all_calls)).alias("nbd_share"), ratio(c("nbd_td"), c("nbd")).alias("nbd_rate"))
    with_bd, with_nbd = F.coalesce("bd_rate", "nbd_rate"), F.coalesce("nbd_rate", "bd_rate")
    return rates.select(
        "*", ((c("bd_share") - c("nbd_share")) * (with_bd + with_nbd) / 2).alias("call_effect"),
        ((with_bd - with_nbd) * (c("bd_share") + c("nbd_share")) / 2).alias("success_effect"))


def drives_since_big_play(plays: DataFrame, cfg: StudyConfig = StudyConfig()) -> DataFrame:
    """Scoring rate of a team's first, second ... drive since its defense's last big play (0: none so far), by start.

    ``plays`` must be free of the placeholder game: a game is read in one piece.
    """
    c = F.col
    big = (c("safety") == 1) | ((c("touchdown") == 0) & (
        (c("interception") == 1) | (c("fumble_lost") == 1) | (c("fourth_down_failed") == 1) | (c("punt_blocked") == 1)
        | (c("field_goal_result") == "blocked")))
    drives = offensive_drives(plays, at=F.struct("play_seq", "play_key"), yards=c("yardline_100"), margin=c("score_differential"))
    events = drives.withColumn("big", F.lit(0)).unionByName(
        plays.where(big & c("defteam").isNotNull()).select(
            "season", "game_id", c("defteam").alias("team"), F.struct("play_seq", "play_key").alias("at"), F.lit(1).alias("big")),
        allowMissingColumns=True)
    game = Window.partitionBy("season", "game_id", "team")
    counted = events.withColumn("spell", F.sum("big").over(game.orderBy("at", "big"))).where("big = 0").withColumn(
        "number", F.row_number().over(Window.partitionBy("season", "game_id", "team", "spell").orderBy("at")))
    return (counted.withColumn("starting_position", field_bucket_label("yards"))
            .where(c("starting_position").isNotNull() & (F.abs("margin") < cfg.margin))
            .groupBy(F.when(c("spell") > 0, c("number")).otherwise(0).alias("drives_since"), "starting_position")
            .agg(F.count(F.lit(1)).alias("drives"), F.avg(c("scored").cast("int")).alias("scoring_rate")))


def game_won_after_big_play(plays: DataFrame, cfg: StudyConfig = StudyConfig()) -> DataFrame:
    """How often the team with the ball goes on to win, by cohort of the drive and score when it starts.

    ``plays`` must be free of the placeholder game, whose points belong to many games.
    """
    c, order, (points, scorer) = F.col, F.col(D.ORDER), _score()
    first = {name: F.min_by(column, order) for name, column in (
        ("season", "season"), ("team", "posteam"), ("opponent", "defteam"), ("lead", "score_differential"))}
    drives = D.drive_table(plays, cfg, first, keep=("posteam", "defteam", "score_differential")).dropna(subset=["team", "opponent"])
    final = plays.select("season", "game_id", scorer.alias("team"), points.alias("points")).where("points IS NOT NULL").groupBy(
        "season", "game_id", "team").agg(F.sum("points").alias("points"))
    played = (drives.select("season", "game_id", "team", "opponent", "BD_drive", "lead")
              .join(final, ["season", "game_id", "team"], "left")
              .join(final.toDF("season", "game_id", "opponent", "against"), ["season", "game_id", "opponent"], "left"))
    ahead = F.coalesce("points", F.lit(0)) - F.coalesce("against", F.lit(0))
    return played.groupBy("BD_drive", c("lead").alias("score_differential")).agg(
        F.count(F.lit(1)).alias("drives"), F.count_if(ahead > 0).alias("wins"), F.count_if(ahead == 0).alias("ties")
    ).withColumn("win_rate", ratio(c("wins"), c("drives")))
