"""Streaming jobs: after all input has arrived they equal the batch jobs, and restarts repeat nothing."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from drivelab.plans import analyses as A
from drivelab.plans import corrections as C
from drivelab.plans import drives as D
from drivelab.sources import plays as S
from drivelab.streaming import feeds as SF
from drivelab.streaming import refresh as RF


def _rows(df):
    return sorted((tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in df.collect()),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture()
def feed(spark, data_root):
    """A feed folder receiving the sf0.001 plays in two deliveries, split by arrival time."""
    src = os.path.join(data_root, "sf0.001")
    root = tempfile.mkdtemp(prefix="feed-")
    plays = spark.read.parquet(os.path.join(src, "pro_plays.parquet"))
    updates = spark.read.parquet(os.path.join(src, "pro_play_updates.parquet"))
    plays = plays.withColumn("__t", F.unix_micros(F.col("ingested_at").cast("timestamp")))
    updates = updates.withColumn("__t", F.unix_micros(F.col("updated_at").cast("timestamp")))
    cut = plays.agg(F.percentile("__t", 0.6)).first()[0]
    ucut = updates.agg(F.percentile("__t", 0.5)).first()[0]
    return {"root": root, "src": src, "plays": plays, "updates": updates, "cut": cut, "ucut": ucut}


def _deliver(df, folder, name):
    df.drop("__t").coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_landing_two_deliveries_equals_batch_ingest(spark, feed):
    inbox = os.path.join(feed["root"], "plays_in")
    table, ckpt = os.path.join(feed["root"], "landed"), os.path.join(feed["root"], "ckpt")
    plays = feed["plays"]
    # Later deliveries carry late rows; deliver the newest rows first to mimic rows months late.
    _deliver(plays.where(F.col("__t") > feed["cut"]), inbox, "part1")
    state = os.path.join(feed["root"], "drive_table_versions")
    first_landed = SF.land_plays(spark, inbox, table, ckpt)
    first = first_landed.count()
    RF.refresh_drive_table(spark, first_landed, state)
    _deliver(plays.where(F.col("__t") <= feed["cut"]), inbox, "part2")
    landed = SF.land_plays(spark, inbox, table, ckpt)
    refreshed = RF.refresh_drive_table(spark, landed, state)
    again = SF.land_plays(spark, inbox, table, ckpt)
    batch = S.read_pro_plays(spark, os.path.join(feed["src"], "pro_plays.parquet"))
    assert 0 < first < landed.count()
    assert _rows(landed) == _rows(batch)
    assert again.count() == landed.count()
    # Late rows reach the drive results.
    assert _rows(A.drive_result_distribution(D.drive_table(landed))) == _rows(
        A.drive_result_distribution(D.drive_table(batch)))
    # Refreshing after each delivery (rebuilding only touched games) ends at the batch table.
    assert _rows(refreshed) == _rows(D.drive_table(batch))


def test_corrections_merge_in_any_order(spark, feed):
    inbox = os.path.join(feed["root"], "updates_in")
    state, ckpt = os.path.join(feed["root"], "state"), os.path.join(feed["root"], "uckpt")
    u = feed["updates"]
    # The later-dated half arrives first, so older corrections arrive after newer ones.
    _deliver(u.where(F.col("__t") > feed["ucut"]), inbox, "part1")
    SF.merge_corrections(spark, inbox, state, ckpt)
    _deliver(u.where(F.col("__t") <= feed["ucut"]), inbox, "part2")
    winners = SF.merge_corrections(spark, inbox, state, ckpt)
    replay = SF.merge_corrections(spark, inbox, state, ckpt)
    raw = S.read_raw_pro_plays(spark, os.path.join(feed["src"], "pro_plays.parquet"))
    expected = C.apply_corrections(raw, S.read_play_updates(spark, os.path.join(feed["src"], "pro_play_updates.parquet")))
    assert _rows(C.apply_corrections(raw, winners)) == _rows(expected)
    assert replay.count() == winners.count()


def test_arrival_counts_match_batch(spark, feed):
    inbox = os.path.join(feed["root"], "plays_in2")
    state, ckpt = os.path.join(feed["root"], "arr"), os.path.join(feed["root"], "arrckpt")
    plays = feed["plays"]
    _deliver(plays.where(F.col("__t") > feed["cut"]), inbox, "part1")
    SF.daily_arrival_counts(spark, inbox, state, ckpt)
    _deliver(plays.where(F.col("__t") <= feed["cut"]), inbox, "part2")
    got = SF.daily_ingest_counts(SF.daily_arrival_counts(spark, inbox, state, ckpt))
    p = plays.drop("__t").withColumn("ingest_date", F.to_date("ingested_at"))
    first = p.groupBy("game_id").agg(F.min("ingest_date").alias("f"))
    expected = (p.join(first, "game_id").groupBy("ingest_date", "season")
                .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("game_id").alias("games"),
                     F.count_if(F.datediff("ingest_date", "f") > 30).alias("late_plays")))
    assert _rows(got.select("ingest_date", "season", "plays", "games", "late_plays")) == _rows(expected)


def test_a_later_batch_replaces_counts_of_plays_without_season(spark, tmp_path):
    # Plays of a made-up game; two batches add to the same day.
    inbox, state, ckpt = (str(tmp_path / name) for name in ("in", "state", "ckpt"))
    for part, keys in (("part1", [1, 2]), ("part2", [3])):
        rows = [{"play_key": k, "game_id": "g", "ingested_at": dt.datetime(2010, 9, 10, 12)} for k in keys]
        _deliver(spark.createDataFrame(rows, S.S.RAW_PRO_PLAYS).withColumn("__t", F.lit(0)), inbox, part)
        counts = SF.daily_ingest_counts(SF.daily_arrival_counts(spark, inbox, state, ckpt))
    assert [tuple(r)[1:] for r in counts.collect()] == [(None, 3, 1, 0)]


def test_published_tables_follow_the_feeds_and_rest_without_news(spark, feed):
    from drivelab import studies

    inbox = feed["root"]
    _deliver(feed["plays"].where(F.col("__t") <= feed["cut"]), inbox, "pro_plays.parquet/part1")
    _deliver(feed["updates"].where(F.col("__t") > feed["ucut"]), inbox, "pro_play_updates.parquet/part1")
    versions = lambda: sorted(os.listdir(studies._stream_dir(spark, inbox, "merged_plays").removeprefix("file:")))

    def batch():
        updates = S.read_play_updates(spark, os.path.join(inbox, "pro_play_updates.parquet", "*"))
        return C.apply_corrections(S.read_raw_pro_plays(spark, os.path.join(inbox, "pro_plays.parquet", "*")), updates)

    assert _rows(studies.streaming_corrections_merge(spark, inbox)) == _rows(batch())
    studies.refresh_drive_table(spark, inbox)
    seen = versions()
    assert _rows(studies.streaming_corrections_merge(spark, inbox)) == _rows(batch()) and versions() == seen
    # The rest arrives, and the next run stops before it publishes.
    _deliver(feed["plays"].where(F.col("__t") > feed["cut"]), inbox, "pro_plays.parquet/part2")
    _deliver(feed["updates"].where(F.col("__t") <= feed["ucut"]), inbox, "pro_play_updates.parquet/part2")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(studies.V, "commit_version", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        patch.setattr(RF, "commit_version", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        for job in (studies.streaming_corrections_merge, studies.refresh_drive_table):
            with pytest.raises(KeyboardInterrupt):
                job(spark, inbox)
    assert _rows(studies.streaming_corrections_merge(spark, inbox)) == _rows(batch())
    typed = S.type_pro_plays(batch().where(F.col("season").isin(list(S.PRO_SEASONS))))
    assert _rows(studies.refresh_drive_table(spark, inbox)) == _rows(D.drive_table(typed))
    record = RF.published_record(spark, studies._stream_dir(spark, inbox, "drive_table_versions"))
    assert record["last_arrival"] == feed["plays"].agg(F.max("ingested_at")).first()[0]
    assert record["last_correction"] == feed["updates"].agg(F.max("updated_at")).first()[0]
