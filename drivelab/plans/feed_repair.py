"""Repairing the play feed: each play once, and plays of the placeholder game back under their own game."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivelab.operators.joins import sized
from drivelab.operators.sequence import nearest_row
from drivelab.session import ensure_checkpoint_dir

# The feed files plays under this game when it can't tell theirs.
PLACEHOLDER_GAME = "UNK"

# What makes two rows deliveries of one play, whatever their play_key.
PLAY_PLACE = ("season", "game_id", "play_seq")


# Keys of repeated and replaced plays: up to this many, some 100 MB, are sent to every task, and the plays stay in place.
FEW_KEYS = 2_000_000


def superseded_plays(plays: DataFrame) -> DataFrame:
    """``play_key`` of every delivery that a later one replaced, with the key that ``replaced_by`` names.

    Only plays delivered under several keys take part after a first count over narrow rows.
    """
    ensure_checkpoint_dir(plays.sparkSession)
    keys = plays.select(*PLAY_PLACE, "play_key", "ingested_at")
    latest = keys.groupBy(*PLAY_PLACE).agg(
        F.max(F.struct("ingested_at", "play_key")).alias("latest"), F.min("play_key").alias("least"),
        F.max("play_key").alias("greatest")).where("least < greatest").select(
        *PLAY_PLACE, F.col("latest.play_key").alias("replaced_by")).checkpoint()
    return keys.join(sized(latest, FEW_KEYS), list(PLAY_PLACE)).where("play_key != replaced_by").select(
        "play_key", "replaced_by").distinct()


def latest_deliveries(plays: DataFrame, superseded: DataFrame) -> DataFrame:
    """Each play of a raw play table once, as last delivered, with the number of its ``deliveries``.

    ``superseded`` comes from ``superseded_plays``.  What is left after it are copies of the rows to keep.
    """
    ensure_checkpoint_dir(plays.sparkSession)
    kept = [c for c in plays.columns if c != "deliveries"]
    replaced = superseded.groupBy(F.col("replaced_by").alias("play_key")).agg(
        (F.count(F.lit(1)) + 1).alias("deliveries")).checkpoint()
    current = plays.select(*kept).join(sized(superseded.select("play_key").checkpoint(), FEW_KEYS), "play_key", "left_anti")
    return _without_copies(current).join(sized(replaced, FEW_KEYS), "play_key", "left").select(
        *kept, F.coalesce("deliveries", F.lit(1)).cast("long").alias("deliveries"))


def _without_copies(plays: DataFrame) -> DataFrame:
    """One row per ``play_key``; if few keys are repeated, only their rows are moved."""
    repeated = plays.groupBy("play_key").agg(F.count(F.lit(1)).alias("n")).where("n > 1 AND play_key IS NOT NULL").select(
        "play_key").checkpoint()
    if repeated.limit(FEW_KEYS + 1).count() > FEW_KEYS:
        return plays.dropDuplicates(["play_key"])
    marked = plays.join(F.broadcast(repeated.withColumn("__copied", F.lit(True))), "play_key", "left").withColumn(
        "__copied", F.col("__copied").isNotNull() | F.col("play_key").isNull())
    return marked.where("NOT __copied").unionByName(marked.where("__copied").dropDuplicates(["play_key"])).drop("__copied")


def _matches(unmatched: DataFrame, plays: DataFrame, games: DataFrame) -> DataFrame:
    """For each season, pair of teams (in order) and day of arrival among ``unmatched``: the latest game that it can be.

    Returns season, team_a, team_b, day, game_day's number of ``games`` and one ``game_id`` of them.  Rows are few: they
    are counted in pairs of teams and days, not in plays.
    """
    pair = ["season", "team_a", "team_b"]
    asked = unmatched.select(*pair, "day").distinct().where("team_a IS NOT NULL AND day IS NOT NULL")
    free = games.join(plays.select("game_id").distinct(), "game_id", "left_anti").groupBy(
        "season", F.least("home_team", "away_team").alias("team_a"), F.greatest("home_team", "away_team").alias("team_b"),
        F.datediff("game_date", F.lit("1970-01-01").cast("date")).cast("long").alias("day")).agg(
        F.count(F.lit(1)).alias("games"), F.min("game_id").alias("found"))
    # A game of the same day comes first, so it counts as an earlier one.
    both = free.withColumn("asks", F.lit(0)).unionByName(asked.withColumn("asks", F.lit(1)), allowMissingColumns=True)
    seen = nearest_row(both, ("games", "found"), segment=pair, within=pair, seq="day", ties=("asks",),
                       where=F.col("asks") == 0, out="game")
    return seen.where("asks = 1 AND game IS NOT NULL").select(*pair, "day", "game.games", "game.found")


def resolve_placeholder(plays: DataFrame, games: DataFrame) -> DataFrame:
    """The plays of the placeholder game with ``status`` and ``matched_game_id``; repeated rows stay repeated.

    A play can belong to a game of its season and its two teams that has no plays of its own and took place by
    the day the play arrived.  The latest such game is its match; two on that day leave it ambiguous.
    """
    ensure_checkpoint_dir(plays.sparkSession)
    c = F.col
    known = c("posteam").isNotNull() & c("defteam").isNotNull()
    unmatched = plays.where(c("game_id") == PLACEHOLDER_GAME).withColumns({
        "team_a": F.when(known, F.least("posteam", "defteam")), "team_b": F.when(known, F.greatest("posteam", "defteam")),
        "day": F.datediff(F.to_date("ingested_at"), F.lit("1970-01-01").cast("date")).cast("long")})
    matches = _matches(unmatched, plays, games).checkpoint()
    # Plays without teams match nothing; a name of their own each spreads them over the tasks of the join.
    spread = F.coalesce("team_a", F.concat(F.lit("no team "), (F.xxhash64("play_key") % 1000).cast("string")))
    found = unmatched.withColumn("team_a", spread).join(matches, ["season", "team_a", "team_b", "day"], "left")
    return found.select(
        *plays.columns,
        F.when(c("games").isNull(), "no game").when(c("games") == 1, "matched").otherwise("ambiguous").alias("status"),
        F.when(c("games") == 1, c("found")).alias("matched_game_id"))


def refile(plays: DataFrame, resolved: DataFrame) -> DataFrame:
    """The whole play table with matched plays under their game; ``resolved`` comes from ``resolve_placeholder``."""
    matched = resolved.withColumn("game_id", F.coalesce("matched_game_id", "game_id")).select(*plays.columns)
    return plays.where(~F.col("game_id").eqNullSafe(PLACEHOLDER_GAME)).unionByName(matched)
