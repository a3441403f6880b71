"""The main study: from qualifying plays to the classified drive table.

Steps, in the order that decides the result:

1. ``eligible_plays``: first-half plays whose type is known and not excluded.
2. ``qualifying_plays``: each (game_id, drive) gets its start quarter and field
   position from its earliest eligible play; drives starting in the wrong
   quarter are dropped, then plays of non-close games.  The start stays that of
   step 2 even when its play fails the score filter.
3. ``big_play_triggers``: each qualifying play is compared with the previous
   qualifying play in file order (crossing games unless scope is 'game').
4. ``drive_roll_up``: plays collapse into drives on six drive-level keys.
5. ``drive_table``: drives are classified and incomplete ones dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drivelab.config import StudyConfig
from drivelab.functions.columns import field_bucket_label, flag, sum_or_zero
from drivelab.operators.sequence import DEFAULT_BLOCK, packed_key_order, packed_order, prev_or, previous_row
from drivelab.session import ensure_checkpoint_dir
from drivelab.sources.schemas import PRO_ORDER

DRIVE_KEYS = ("game_id", "drive", "drive_start_quarter", "starting_position",
              "drive_first_downs", "drive_ended_with_score")

TRIGGER_COLUMNS = {
    "interception": "after_interception",
    "fumble_lost": "after_fumble_lost",
    "fourth_down_failed": "after_fourth_down_failed",
    "safety": "after_safety",
    "blocked_kick": "after_blocked_kick",
}

# Column with_triggers adds: a long that orders the plays of one game_id.
ORDER = "__order"

FIRST_PLAY_VALUES = ("yards_gained", "touchdown", "safety", "interception", "fumble_lost")

ROLL_UP_COLUMNS = (
    *DRIVE_KEYS,
    "drive_after_interception", "drive_after_fumble_lost", "drive_after_fourth_down_failed",
    "drive_after_safety", "drive_after_blocked_kick",
    *[f"first_play_{v}" for v in FIRST_PLAY_VALUES],
    "defensive_touchdown_on_drive", "safety_on_drive", "made_field_goal_on_drive", "touchdown_on_drive",
)

DRIVE_TABLE_COLUMNS = (*ROLL_UP_COLUMNS, "first_series_success", "BD_drive", "first_play", "drive_result")

_STRINGS = {"game_id", "starting_position", "BD_drive", "first_play", "drive_result"}
_INTS = {"drive", "drive_start_quarter", "drive_first_downs", "drive_ended_with_score", "touchdown_on_drive",
         "first_series_success", *[f"first_play_{v}" for v in FIRST_PLAY_VALUES]}
DRIVE_TABLE_SCHEMA = T.StructType([
    T.StructField(c, T.StringType() if c in _STRINGS else T.IntegerType() if c in _INTS else T.LongType())
    for c in DRIVE_TABLE_COLUMNS
])


def play_order() -> Column:
    """Sort key of plays inside one game_id: later plays compare greater.

    (season, play_seq, play_key) packed into one decimal, so the drive-start
    aggregate over every eligible play runs hash-based.
    """
    return packed_key_order("season", "play_seq", "play_key")


_DRIVE = ("game_id", "__dk", "__dn")


def _drive_join_keys(df: DataFrame) -> DataFrame:
    """Null-free keys of a drive (a null drive is one of its own), and ``__part``, which cuts it into blocks of positions.

    The feed's placeholder game holds a large share of all plays in few drive numbers, so a join by drive alone
    would bring each of them to one task.
    """
    block = F.floor(F.col("play_seq") / F.lit(DEFAULT_BLOCK))
    return df.withColumns({"__dk": F.coalesce(F.col("drive"), F.lit(0)), "__dn": F.col("drive").isNull(), "__blk": block,
                           "__part": F.xxhash64("season", block)})


def eligible_plays(plays: DataFrame, cfg: StudyConfig = StudyConfig()) -> DataFrame:
    """Plays of the configured half with a known, non-excluded play type."""
    return plays.where(
        (F.col("game_half") == cfg.half)
        & F.col("play_type").isNotNull()
        & ~F.col("play_type").isin(list(cfg.excluded_play_types))
    )


def drive_parts(eligible: DataFrame, cfg: StudyConfig, last: tuple[str, ...] = ()) -> DataFrame:
    """One row per part of a drive that starts in the configured quarter, with the drive's start quarter and field position.

    An aggregate with partial sums in each task finds the earliest play of every part; a window over the parts
    finds the earliest of the drive.  ``last`` names play columns to take from the part's last play in a close game, as
    struct ``__tail``; ``__last`` is its place (both are null without such a play).
    """
    # Within a part only position and key differ.
    place = F.struct("play_seq", "play_key")
    tail = [F.max_by(F.struct(*last), F.when(_close(cfg), place)).alias("__tail")] if last else []
    parts = _drive_join_keys(eligible).groupBy("season", *_DRIVE, "__blk", "__part").agg(
        F.min(F.struct(place.alias("place"), "qtr", "yardline_100")).alias("start"),
        *([F.max(F.when(_close(cfg), place)).alias("__last")] if last else []), *tail)
    earliest = Window.partitionBy(*_DRIVE).orderBy("season", "start.place")
    return parts.withColumns({
        "drive_start_quarter": F.first("start.qtr").over(earliest),
        "starting_position": field_bucket_label(F.first("start.yardline_100").over(earliest)),
    }).drop("start").where(F.col("drive_start_quarter") == cfg.start_quarter)


def _close(cfg: StudyConfig) -> Column:
    return F.abs(F.col("score_differential")) < cfg.margin


def _with_starts(eligible: DataFrame, parts: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Eligible plays in close games, with the start of their drive."""
    keys = [*_DRIVE, "__part"]
    starts = parts.select(*keys, "drive_start_quarter", "starting_position")
    return _drive_join_keys(eligible.where(_close(cfg))).join(starts, keys).drop("__dk", "__dn", "__part", "__blk")


def qualifying_plays_full(plays: DataFrame, cfg: StudyConfig = StudyConfig()) -> DataFrame:
    """Typed plays the main study keeps, with drive_start_quarter and starting_position."""
    eligible = eligible_plays(plays, cfg)
    return _with_starts(eligible, drive_parts(eligible, cfg), cfg)


def qualifying_plays(plays: DataFrame, cfg: StudyConfig = StudyConfig()) -> DataFrame:
    return qualifying_plays_full(plays, cfg).select(
        "play_key", "season", "game_id", "play_seq", "drive", "drive_start_quarter", "starting_position"
    )


# Values of the previous qualifying play that the five flags look at.
LAGGED = ("interception", "fumble_lost", "fourth_down_failed", "safety", "punt_blocked", "touchdown", "fg_blocked")

# Play columns the flags, the roll-up and the named drive extras read.
PLAY_INPUTS = (
    "play_key", "season", "game_id", "play_seq", *DRIVE_KEYS[1:], "play_type", "yards_gained", "touchdown",
    "safety", "interception", "fumble_lost", "fourth_down_failed", "punt_blocked", "field_goal_result",
)


def with_fg_blocked(qualifying: DataFrame) -> DataFrame:
    return qualifying.withColumn(
        "fg_blocked", F.when(F.col("field_goal_result") == "blocked", 1).otherwise(0)
    )


def flagged_plays(plays: DataFrame, cfg: StudyConfig = StudyConfig(), keep: tuple[str, ...] = ()) -> DataFrame:
    """Qualifying plays with the five after_* flags, judged on the previous qualifying play.

    ``keep`` names columns beyond ``PLAY_INPUTS`` that stay.  One aggregation of the plays finds both the
    drives' starts and what each block of plays hands on to the next; it is saved, and a second pass uses it.
    """
    within = ("game_id",) if cfg.lag_scope == "game" else ()
    teams = ("posteam", "defteam") if cfg.own_defense else ()
    lagged = (*LAGGED, *teams[1:])
    ensure_checkpoint_dir(plays.sparkSession)
    eligible = with_fg_blocked(eligible_plays(plays, cfg))
    parts = drive_parts(eligible, cfg, lagged).checkpoint()
    tails = parts.where(F.col("__last").isNotNull()).groupBy("season", "game_id", "__blk").agg(
        F.max_by("__tail", "__last").alias("__tail"))
    q = previous_row(_with_starts(eligible, parts, cfg).select(*PLAY_INPUTS, "fg_blocked", *teams, *keep), lagged,
                     segment=("season", "game_id"), seq="play_seq", ties=("play_key",), within=within, out="__prev",
                     position="__pos", tails=tails)
    return flags_from_previous(q, cfg.own_defense)


def with_triggers_carried(qualifying: DataFrame, carry: DataFrame) -> DataFrame:
    """The five flags when each (season, game_id) sequence starts from a given previous play.

    ``carry`` has one row per (season, game_id) with ``__carry``: the LAGGED
    values of the qualifying play before the sequence's first one (null for
    the very first sequence).  Used to rebuild some games without the rest.
    """
    q = previous_row(with_fg_blocked(qualifying.select(*PLAY_INPUTS)), LAGGED, segment=("season", "game_id"),
                     seq="play_seq", ties=("play_key",), within=("season", "game_id"), out="__seq_prev",
                     position="__pos")
    q = (q.join(carry.select("season", "game_id", F.col("__carry").alias("__start_prev")),
                ["season", "game_id"], "left")
         .withColumn("__prev", F.coalesce(F.col("__seq_prev"), F.col("__start_prev")))
         .drop("__seq_prev", "__start_prev"))
    return flags_from_previous(q)


def flags_from_previous(q: DataFrame, own_defense: bool = False) -> DataFrame:
    """Flags from the ``__prev`` struct; a missing previous play counts as all zeros.

    With ``own_defense`` each also needs the offense to have been the defense on the previous play.
    """
    q = q.withColumn(ORDER, packed_order("season", "play_seq", "__pos")).drop("__pos")
    p = {v: prev_or("__prev", v, 0) for v in LAGGED}
    ours = F.col("posteam") == F.col("__prev")["defteam"] if own_defense else F.lit(True)
    no_td = (p["touchdown"] == 0) & ours
    return q.withColumns({
        "after_interception": flag((p["interception"] == 1) & no_td),
        "after_fumble_lost": flag((p["fumble_lost"] == 1) & no_td),
        "after_fourth_down_failed": flag((p["fourth_down_failed"] == 1) & no_td),
        "after_safety": flag((p["safety"] == 1) & ours) if own_defense else p["safety"],
        "after_blocked_kick": flag(((p["fg_blocked"] == 1) | (p["punt_blocked"] == 1)) & no_td),
    }).drop("__prev", "fg_blocked")


def sequence_tails(qualifying: DataFrame) -> DataFrame:
    """Per (season, game_id): the LAGGED values of its last qualifying play, as ``__tail``."""
    q = with_fg_blocked(qualifying)
    return q.groupBy("season", "game_id").agg(
        F.max_by(F.struct(*[F.col(v) for v in LAGGED]), F.struct("play_seq", "play_key")).alias("__tail")
    )


def big_play_triggers(plays: DataFrame, cfg: StudyConfig = StudyConfig()) -> DataFrame:
    return flagged_plays(plays, cfg).select(
        "play_key", "season", "game_id", "play_seq", "drive", *TRIGGER_COLUMNS.values()
    )


def roll_up(flagged: DataFrame, cfg: StudyConfig = StudyConfig(), extras: dict | None = None) -> DataFrame:
    """Collapse flagged qualifying plays into one row per drive key.

    ``extras`` maps further output names to aggregate expressions computed in
    the same pass (for example the first play's type or the drive length), so
    per-drive facts never need a second scan and join.  They read the
    columns in ``PLAY_INPUTS``.
    """
    extras = dict(extras or {})
    order = F.col(ORDER)
    turnover = F.when((F.col("interception") == 1) | (F.col("fumble_lost") == 1), 1).otherwise(0)
    trigger_sums = {
        f"drive_after_{t}": (sum_or_zero(F.col(c)) if t in cfg.triggers else F.lit(0).cast("bigint"))
        for t, c in TRIGGER_COLUMNS.items()
    }
    agg = flagged.groupBy(*DRIVE_KEYS).agg(
        *[e.alias(n) for n, e in trigger_sums.items()],
        *[F.min_by(v, order).alias(f"first_play_{v}") for v in FIRST_PLAY_VALUES],
        sum_or_zero(flag((F.col("touchdown") == 1) & (turnover == 1))).alias("defensive_touchdown_on_drive"),
        sum_or_zero(F.col("safety")).alias("safety_on_drive"),
        F.count_if(F.col("field_goal_result") == "made").alias("made_field_goal_on_drive"),
        sum_or_zero(F.col("touchdown")).alias("__td"),
        *[e.alias(n) for n, e in extras.items()],
    )
    return agg.withColumn(
        "touchdown_on_drive",
        F.when((F.col("__td") == 1) & (F.col("defensive_touchdown_on_drive") == 0), 1).otherwise(0),
    ).select(*ROLL_UP_COLUMNS, *extras)


def drive_roll_up(plays: DataFrame, cfg: StudyConfig = StudyConfig()) -> DataFrame:
    return roll_up(flagged_plays(plays, cfg), cfg)


def classify_drives(rolled: DataFrame) -> DataFrame:
    """Cohort, first-series success, first-play class and drive result; then drop incomplete drives.

    Columns beyond the roll-up's own are carried along and do not take part
    in the null check.
    """
    extras = [c for c in rolled.columns if c not in ROLL_UP_COLUMNS]
    c = F.col
    y = c("first_play_yards_gained")
    first_play = (
        F.when(c("first_play_safety") == 1, "safety")
        .when((c("first_play_interception") == 1) | (c("first_play_fumble_lost") == 1), "turnover")
        .when((c("first_play_interception") == 0) & (c("first_play_fumble_lost") == 0)
              & (c("first_play_touchdown") == 1), "touchdown")
        .when(y < 0, "loss of yardage")
        .when(y <= 3, "0-3 yards gained")
        .when(y <= 6, "4-6 yards gained")
        .when(y <= 9, "7-9 yards gained")
        .when(y <= 29, "10-29 yards gained")
        .when(y <= 49, "30-49 yards gained")
        .when(y >= 50, "50+ yards gained")
    )
    bd = F.lit(False)
    for t in TRIGGER_COLUMNS:
        bd = bd | (c(f"drive_after_{t}") == 1)
    drive_result = (
        F.when(c("defensive_touchdown_on_drive") == 1, "defensive touchdown")
        .when(c("safety_on_drive") == 1, "safety")
        .when(c("made_field_goal_on_drive") == 1, "field goal")
        .when(c("touchdown_on_drive") == 1, "touchdown")
        .otherwise("no points")
    )
    return rolled.withColumns({
        "first_series_success": flag((c("drive_first_downs") > 0) | (c("drive_ended_with_score") > 0)),
        "BD_drive": F.when(bd, "BD_Drive").otherwise("NBD_Drive"),
        "first_play": first_play,
        "drive_result": drive_result,
    }).select(*DRIVE_TABLE_COLUMNS, *extras).dropna(how="any", subset=list(DRIVE_TABLE_COLUMNS))


def drive_table(plays: DataFrame, cfg: StudyConfig = StudyConfig(), extras: dict | None = None,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """The classified drive table built from typed pro plays.

    ``extras`` adds per-drive aggregates over the drive's qualifying plays
    (see ``roll_up``); ``drive_extras`` names the common ones.  ``keep`` names
    play columns beyond ``PLAY_INPUTS`` that they read.
    """
    return classify_drives(roll_up(flagged_plays(plays, cfg, keep), cfg, extras))


def college_study_plays(plays: DataFrame, states: DataFrame) -> DataFrame:
    """College plays in the columns the study reads, from the typed play feed and the typed state feed.

    A play without a state is left out; a repeated play stays repeated.
    """
    return plays.select(
        F.col("play_id").alias("play_key"), "season", "game_id", "play_seq", F.col("drive_id").alias("drive"), "play_type",
        F.col("drive_start_yards_to_goal").alias("yardline_100"), "yards_gained", "touchdown",
    ).join(states.withColumnRenamed("play_id", "play_key"), "play_key")


def drive_extras(*names: str) -> dict:
    """Named per-drive aggregates: season and play_type of the first play, plays, yards."""
    order = F.col(ORDER)
    known = {
        "season": F.min_by("season", order),
        "play_type": F.min_by("play_type", order),
        "plays": F.count(F.lit(1)),
        "yards": sum_or_zero(F.col("yards_gained")),
    }
    return {n: known[n] for n in names}


__all__ = [
    "DRIVE_KEYS", "DRIVE_TABLE_COLUMNS", "ROLL_UP_COLUMNS", "PRO_ORDER", "PLAY_INPUTS",
    "eligible_plays", "drive_parts", "qualifying_plays", "qualifying_plays_full", "flagged_plays",
    "big_play_triggers", "roll_up", "drive_roll_up", "classify_drives", "drive_table", "college_study_plays",
    "drive_extras",
]
