"""Continuous ingestion of the play and corrections feeds with Structured Streaming.

Feeds arrive as Parquet files in a folder (or match a glob).  Each job keeps
its progress in a checkpoint folder, so a restart after a stop resumes after
the last committed micro-batch:

* the file sink commits every batch in its own metadata log, so readers of a
  landed table see each input row exactly once, even after retries;
* ``foreachBatch`` writers put batch ``n`` in a folder named for ``n`` with
  overwrite semantics, so a batch replayed after a failure replaces its own
  earlier attempt instead of adding to it.

No job drops a row for lateness: none of them sets a watermark that would
discard data.  Results that depend on all rows so far (drive tables, shares)
are recomputed from the landed tables, so late rows and corrections reach
every drive they affect, including the first drives of the following game.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drivelab.plans.corrections import winning_corrections
from drivelab.sources import schemas as S
from drivelab.sources.plays import PRO_SEASONS, type_pro_plays
from drivelab.sources.versions import latest_version


def _read_stream(spark: SparkSession, source: str, schema, max_files_per_trigger: int) -> DataFrame:
    """A file stream over ``source``: a folder (searched recursively) of Parquet files, or one file."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        return reader.option("pathGlobFilter", posixpath.basename(source)).parquet(posixpath.dirname(source))
    return reader.option("recursiveFileLookup", "true").parquet(source)


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def last_batch(spark: SparkSession, checkpoint: str) -> int:
    """Number of the last batch that a stream finished, -1 before the first; unchanged by a run that finds nothing new."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(checkpoint, "commits")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []
    return max((int(name) for name in names if name.isdigit()), default=-1)


def land_plays(spark: SparkSession, source: str, table: str, checkpoint: str, typed: bool = True,
               seasons=PRO_SEASONS, max_files_per_trigger: int = 16) -> DataFrame:
    """Append the play feed to ``table`` (partitioned by season); return the landed table.

    With ``typed`` the rows are cast as the batch ingest does and limited to
    ``seasons``; otherwise they are landed as delivered.
    """
    stream = _read_stream(spark, source, S.RAW_PRO_PLAYS, max_files_per_trigger)
    if typed:
        stream = type_pro_plays(stream)
        if seasons is not None:
            stream = stream.where(F.col("season").isin(list(seasons)))
    _run(stream.writeStream.format("parquet").partitionBy("season")
         .option("checkpointLocation", checkpoint).option("path", table).outputMode("append"))
    schema = S.TYPED_PRO_PLAYS if typed else S.RAW_PRO_PLAYS
    return spark.read.schema(schema).parquet(table).select(*schema.fieldNames())


def merge_corrections(spark: SparkSession, source: str, state: str, checkpoint: str,
                      max_files_per_trigger: int = 16) -> DataFrame:
    """Fold the corrections feed into a table of winning corrections, one row per play_key.

    Each micro-batch re-decides the winner of the keys it corrects, from the
    previous winner and the batch's corrections, and carries the other keys
    over.  Taking the winner is idempotent and order-free, so a
    correction that arrives after a later-dated one for the same play loses
    to it, and replaying a batch changes nothing.  State version ``n`` is
    written by batch ``n`` alone; readers take the highest committed version.
    """
    stream = _read_stream(spark, source, S.RAW_PRO_PLAY_UPDATES, max_files_per_trigger)

    def fold(batch: DataFrame, batch_id: int) -> None:
        # Only keys corrected in this batch are re-decided; the rest of the
        # state is carried over as it is.  The batch is read several times.
        batch.persist()
        cols = batch.columns
        previous = latest_version(spark, state, before=batch_id)
        if previous is None:
            merged = winning_corrections(batch).select(*cols)
        else:
            prev = spark.read.schema(S.RAW_PRO_PLAY_UPDATES).parquet(previous).select(*cols)
            keys = batch.select("play_key").distinct()
            touched = prev.join(keys, "play_key", "left_semi").unionByName(batch)
            merged = prev.join(keys, "play_key", "left_anti").unionByName(
                winning_corrections(touched).select(*cols))
        merged.write.mode("overwrite").parquet(posixpath.join(state, f"v={batch_id:012d}"))
        batch.unpersist()

    _run(stream.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint))
    current = latest_version(spark, state)
    if current is None:
        return spark.createDataFrame([], S.RAW_PRO_PLAY_UPDATES)
    return spark.read.schema(S.RAW_PRO_PLAY_UPDATES).parquet(current)


def daily_arrival_counts(spark: SparkSession, source: str, state: str, checkpoint: str,
                         max_files_per_trigger: int = 16) -> DataFrame:
    """Keep play counts per (game_id, season, arrival date) with a streaming aggregation.

    The aggregation runs in update mode without a watermark, so rows of any
    lateness update their key.  Each micro-batch merges the updated keys
    into the previous version of the counts table.
    """
    stream = _read_stream(spark, source, S.RAW_PRO_PLAYS, max_files_per_trigger)
    counts = (stream.withColumn("ingest_date", F.to_date("ingested_at"))
              .groupBy("game_id", "season", "ingest_date").agg(F.count(F.lit(1)).alias("plays")))
    keys = ["game_id", "season", "ingest_date"]

    def fold(batch: DataFrame, batch_id: int) -> None:
        # A batch holds the full count of each key that it touches, which replaces the count of before.
        previous = latest_version(spark, state, before=batch_id)
        merged = batch
        if previous is not None:
            both = spark.read.parquet(previous).withColumn("new", F.lit(0)).unionByName(batch.withColumn("new", F.lit(1)))
            merged = both.groupBy(*keys).agg(F.max_by("plays", "new").alias("plays"))
        merged.write.mode("overwrite").parquet(posixpath.join(state, f"v={batch_id:012d}"))

    _run(counts.writeStream.outputMode("update").foreachBatch(fold).option("checkpointLocation", checkpoint))
    current = latest_version(spark, state)
    if current is None:
        return spark.createDataFrame([], "game_id string, season int, ingest_date date, plays bigint")
    return spark.read.parquet(current)


def daily_ingest_counts(arrivals: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Plays, games and late plays per (arrival date, season) from per-game arrival counts.

    A play is late when it arrived more than ``late_after_days`` after the
    first arrival of any play of its game.
    """
    # A game has one row per season and day of arrival, so even the placeholder game is a small group.
    first = F.min("ingest_date").over(Window.partitionBy("game_id"))
    late = F.datediff("ingest_date", "__first") > late_after_days
    return (
        arrivals.where("game_id IS NOT NULL").withColumn("__first", first)
        .groupBy("ingest_date", "season")
        .agg(F.sum("plays").alias("plays"), F.count_distinct("game_id").alias("games"),
             F.coalesce(F.sum(F.when(late, F.col("plays"))), F.lit(0)).alias("late_plays"))
    )
