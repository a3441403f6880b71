"""Applying the corrections feed to the play table.

A correction replaces, adds or deletes one play (``play_key``).  The winning
correction of a key is the one with the latest ``updated_at``, ties going to
the greatest ``update_id``; that makes the merge order-independent and
idempotent.  Winners are found with ``max_by`` aggregates, which combine
partially on the map side, so a key with very many corrections never sits in
one task as a whole group.  The merge is an anti join plus a union, both
partitioned on ``play_key``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drivelab.sources.schemas import PRO_COLUMNS

VALUE_COLUMNS = tuple(c for c in PRO_COLUMNS if c != "play_key")


def _rank() -> F.Column:
    return F.struct(F.col("updated_at"), F.col("update_id"))


def latest_correction_per_play(updates: DataFrame) -> DataFrame:
    """One row per play_key: its winning correction, how many it has, and whether the winner's time is tied."""
    per_time = updates.groupBy("play_key", "updated_at").agg(
        F.count(F.lit(1)).alias("__n"),
        F.max("update_id").alias("__id"),
        F.max_by("op", "update_id").alias("__op"),
    )
    per_key = per_time.groupBy("play_key").agg(
        F.max_by(F.struct("updated_at", "__id", "__op", "__n"), "updated_at").alias("__w"),
        F.sum("__n").alias("corrections"),
    )
    w = F.col("__w")
    return per_key.select(
        "play_key", w["__id"].alias("update_id"), w["__op"].alias("op"), w["updated_at"].alias("updated_at"),
        "corrections", (w["__n"] > 1).alias("tied"),
    )


def winning_corrections(updates: DataFrame) -> DataFrame:
    """The full winning correction row of each play_key."""
    cols = ["update_id", "op", "updated_at", *VALUE_COLUMNS]
    return updates.groupBy("play_key").agg(
        F.max_by(F.struct(*cols), _rank()).alias("__w")
    ).select("play_key", "__w.*")


def apply_corrections(plays: DataFrame, updates: DataFrame) -> DataFrame:
    """The play table with the latest correction of every corrected key applied.

    Keys without corrections keep all their rows (copies included); a key
    whose winner is a delete disappears; a key whose winner is an upsert has
    exactly the winner's row, whether it existed before or not.
    """
    winners = winning_corrections(updates)
    untouched = plays.select(*PRO_COLUMNS).join(winners.select("play_key"), "play_key", "left_anti")
    upserted = winners.where(F.col("op") == "upsert").select(*PRO_COLUMNS)
    return untouched.unionByName(upserted)


def as_of(plays: DataFrame, updates: DataFrame, moment: dt.datetime | str) -> DataFrame:
    """The corrected play table as known at ``moment``: later arrivals and corrections are ignored.

    A moment given as text is read in the session's time zone.
    """
    ts = F.lit(moment).cast("timestamp")
    return apply_corrections(plays.where(F.col("ingested_at") <= ts), updates.where(F.col("updated_at") <= ts))


def correction_conflicts(updates: DataFrame) -> DataFrame:
    """Plays whose corrections at the latest time disagree in op or some value.

    Values compare with nulls equal and NaN equal to NaN, as Spark's grouping
    does.
    """
    latest = updates.groupBy("play_key").agg(F.max("updated_at").alias("__m"))
    tied = updates.join(latest, (updates["play_key"] == latest["play_key"])
                        & (updates["updated_at"] == latest["__m"]), "left_semi")
    return (
        tied.groupBy("play_key", "updated_at")
        .agg(
            F.count(F.lit(1)).alias("tied_corrections"),
            F.max("update_id").alias("winner"),
            F.count_distinct("op").alias("ops"),
            F.count_distinct(F.struct("op", *VALUE_COLUMNS)).alias("__versions"),
        )
        .where((F.col("tied_corrections") >= 2) & (F.col("__versions") >= 2))
        .drop("__versions")
    )


def play_history(plays: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version of every play, with the time from ``valid_from`` to ``valid_to`` (null while it still holds).

    A delivered play is its first version, unless a correction of it is as old or older.  Of corrections
    of one moment the one with the greatest ``update_id`` counts.  A deletion ends the version before it.
    """
    counted = updates.groupBy("play_key", "updated_at").agg(F.max("update_id").alias("update_id"))
    corrections = updates.join(counted, ["play_key", "updated_at", "update_id"], "left_semi").withColumnRenamed(
        "updated_at", "valid_from")
    delivered = plays.select(*PRO_COLUMNS).dropDuplicates(["play_key"]).withColumn("valid_from", F.col("ingested_at"))
    versions = corrections.unionByName(delivered, allowMissingColumns=True)
    key = Window.partitionBy("play_key")
    from_feed = F.col("update_id").isNull()
    first = F.min(F.when(~from_feed, F.col("valid_from"))).over(key)
    kept = versions.withColumn("first", first).where(~from_feed | F.col("first").isNull() | (F.col("first") > F.col("valid_from")))
    return (kept.withColumn("valid_to", F.lead("valid_from").over(key.orderBy("valid_from")))
            .where(from_feed | (F.col("op") != "delete"))
            .select("play_key", "valid_from", "valid_to", "update_id", *VALUE_COLUMNS))
