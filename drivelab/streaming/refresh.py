"""Keeping the published drive table current without rebuilding every game.

A game's drive rows depend on its own plays and on one value from outside:
the last qualifying play before each of its (season, game_id) sequences
(the previous play of its first qualifying play).  Each run therefore keeps,
next to the published table:

* a fingerprint per game_id (row count and hashes of its corrected plays),
  which tells which games changed since the last run;
* the tail of every (season, game_id) sequence (the values of its last
  qualifying play), and the carry of every sequence (its predecessor's tail).

A run rebuilds the drives of the games whose plays changed plus the games
whose carry changed (the next game in order, or further when games between
were emptied), and keeps every other row of the previous table.  The
predecessor of each sequence comes from ``previous_row`` over the tails
table, which has one narrow row per sequence.  Every version is written to a
new folder and published by its commit marker, so a stopped run leaves the
previous table in place and a rerun repeats the same work.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivelab.config import StudyConfig
from drivelab.operators.sequence import previous_row
from drivelab.plans import drives as D
from drivelab.sources.versions import commit_version, latest_version, next_version


def game_fingerprints(plays: DataFrame) -> DataFrame:
    """Per game_id: row count and order-free hashes of its rows (copies included)."""
    h = F.xxhash64(*[F.col(c) for c in plays.columns])
    wide = "decimal(20,0)"  # sums of any number of rows fit
    return plays.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.shiftrightunsigned(h, 32).cast(wide)).alias("hash_hi"),
        F.sum(h.bitwiseAND(F.lit(0xFFFFFFFF)).cast(wide)).alias("hash_lo"),
        F.bit_xor(h).alias("hash_xor"),
    )


def _carries(tails: DataFrame) -> DataFrame:
    """Per (season, game_id): the tail of the sequence before it in play order (null for the first)."""
    chain = previous_row(
        tails.withColumn("__z", F.lit(0)), ("__tail",), segment=("season", "game_id"), seq="__z", out="__p"
    )
    return chain.select("season", "game_id", F.col("__p")["__tail"].alias("__carry"))


def _changed(new: DataFrame, old: DataFrame | None, keys: list[str]) -> DataFrame:
    """Keys whose row differs between two tables (present in only one counts as differing)."""
    if old is None:
        return new.select(*keys)
    values = [c for c in new.columns if c not in keys]
    n = new.select(*keys, *[F.col(c).alias(f"__n_{c}") for c in values])
    o = old.select(*keys, *[F.col(c).alias(f"__o_{c}") for c in values])
    same = F.lit(True)
    for c in values:
        same = same & F.col(f"__n_{c}").eqNullSafe(F.col(f"__o_{c}"))
    return n.join(o, keys, "full_outer").where(~same).select(*keys)


def refresh_drive_table(spark: SparkSession, plays: DataFrame, state: str,
                        cfg: StudyConfig = StudyConfig(), record: DataFrame | None = None) -> DataFrame:
    """Bring the drive table under ``state`` up to date with typed, corrected ``plays``.

    ``record`` is a one-row table that tells what input the run saw; it is published with the version (see
    ``published_record``), so the two can't differ after a stop.  Returns the published table after the run; it always equals
    ``drive_table(plays, cfg)`` with the global previous-play scope.
    """
    previous = latest_version(spark, state)
    target = next_version(spark, state)

    def old(name: str) -> DataFrame | None:
        return spark.read.parquet(posixpath.join(previous, name)) if previous else None

    fingerprints = game_fingerprints(plays)
    changed_games = _changed(fingerprints, old("fingerprints"), ["game_id"])
    # Tails: rebuilt for changed games, carried over for the others.
    changed_plays = plays.join(changed_games, "game_id", "left_semi")
    new_tails = D.sequence_tails(D.qualifying_plays_full(changed_plays, cfg))
    old_tails = old("tails")
    tails = new_tails if old_tails is None else (
        old_tails.join(changed_games, "game_id", "left_anti").unionByName(new_tails)
    )
    tails_path = posixpath.join(target, "tails")
    tails.write.mode("overwrite").parquet(tails_path)
    tails = spark.read.parquet(tails_path)

    carries = _carries(tails)
    carries_path = posixpath.join(target, "carries")
    carries.write.mode("overwrite").parquet(carries_path)
    carries = spark.read.parquet(carries_path)

    moved = _changed(carries, old("carries"), ["season", "game_id"]).select("game_id")
    rebuild = changed_games.unionByName(moved).distinct()
    rebuilt_plays = D.qualifying_plays_full(plays.join(rebuild, "game_id", "left_semi"), cfg)
    rebuilt = D.classify_drives(D.roll_up(D.with_triggers_carried(rebuilt_plays, carries), cfg))
    old_drives = old("drives")
    drives = rebuilt if old_drives is None else (
        old_drives.join(rebuild, "game_id", "left_anti").unionByName(rebuilt)
    )
    drives.write.mode("overwrite").parquet(posixpath.join(target, "drives"))
    fingerprints.write.mode("overwrite").parquet(posixpath.join(target, "fingerprints"))
    if record is not None:
        record.write.mode("overwrite").parquet(posixpath.join(target, "record"))
    commit_version(spark, target)
    return spark.read.schema(D.DRIVE_TABLE_SCHEMA).parquet(posixpath.join(target, "drives"))


def published_drive_table(spark: SparkSession, state: str) -> DataFrame | None:
    """The drive table as last published under ``state``."""
    current = latest_version(spark, state)
    return None if current is None else spark.read.schema(D.DRIVE_TABLE_SCHEMA).parquet(
        posixpath.join(current, "drives"))


def published_record(spark: SparkSession, state: str) -> dict:
    """What input the last published version saw; empty before the first."""
    current = latest_version(spark, state)
    return {} if current is None else spark.read.parquet(posixpath.join(current, "record")).first().asDict()
