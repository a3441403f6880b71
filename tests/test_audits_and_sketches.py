"""Feed checks that split tables, and the approximate profiles against exact answers."""

import math
import os

import pytest
from pyspark.sql import functions as F

from drivelab import studies
from drivelab.plans import audits
from drivelab.sources.schemas import RAW_PRO_PLAYS


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.01")


def test_orphan_split_is_a_partition(spark, small, tmp_path):
    out = str(tmp_path / "orphans")
    summary = studies.orphan_plays(spark, small, out=out)
    quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
    checked = spark.read.parquet(os.path.join(out, "checked_pro_plays"))
    raw = studies.raw_pro_plays(spark, small)
    assert quarantine.count() + checked.count() == raw.count()
    assert summary.agg(F.sum("plays")).first()[0] == quarantine.count()
    games = studies.games(spark, small).select("game_id", F.col("season").alias("gs"))
    bad = checked.join(games, "game_id", "left").where(F.col("gs").isNull() | (F.col("gs") != F.col("season")))
    assert bad.count() == 0


def test_validation_split_and_threshold(spark, small, tmp_path):
    out = str(tmp_path / "valid")
    counts = {r.rule: r.bad_rows for r in studies.validate_play_feed(spark, small, out=out).collect()}
    quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
    valid = spark.read.parquet(os.path.join(out, "valid_pro_plays"))
    raw = studies.raw_pro_plays(spark, small)
    assert quarantine.count() + valid.count() == raw.count()
    assert sum(counts.values()) >= quarantine.count()
    with pytest.raises(ValueError):
        studies.validate_play_feed(spark, small, max_bad_share=0.0, out=str(tmp_path / "strict"))


def _rank_ok(values, v, p, tol):
    values = sorted(values)
    n = len(values)
    target = math.ceil(p * n)
    lo = sum(1 for x in values if x < v) + 1
    hi = sum(1 for x in values if x <= v)
    return lo - tol <= target <= hi + tol


def test_yards_quantiles_rank_error(spark, small):
    got = studies.approx_yards_quantiles(spark, small).collect()
    plays = studies.pro_plays(spark, small, None).where(
        F.col("play_type").isin("pass", "run") & F.col("yards_gained").isNotNull())
    exact = {}
    for r in plays.select("season", "play_type", "yards_gained").collect():
        exact.setdefault((r.season, r.play_type), []).append(r.yards_gained)
    assert {(r.season, r.play_type) for r in got} == set(exact)
    for r in got:
        vals = exact[(r.season, r.play_type)]
        assert r.plays == len(vals)
        assert _rank_ok(vals, r.value, r.p, 0.01 * len(vals) + 1e-9)


def test_distinct_counts_within_five_percent(spark, small):
    got = {r.season: r for r in studies.approx_distinct_games_per_season(spark, small).collect()}
    plays = studies.pro_plays(spark, small, None)
    exact = plays.groupBy("season").agg(
        F.count_distinct("game_id").alias("g"),
        F.count_distinct(F.when(F.col("drive").isNotNull(), F.struct("game_id", "drive"))).alias("d"),
        F.count(F.lit(1)).alias("n"))
    for r in exact.collect():
        assert got[r.season].plays == r.n
        assert abs(got[r.season].games - r.g) <= 0.05 * r.g
        assert abs(got[r.season].drives - r.d) <= 0.05 * r.d


def test_drive_length_quantiles(spark, small):
    got = studies.approx_drive_length_quantiles(spark, small).collect()
    lengths = {}
    for r in studies.drive_lengths(spark, small).select("BD_drive", "plays").collect():
        lengths.setdefault(r.BD_drive, []).append(r.plays)
    for r in got:
        assert r.drives == len(lengths[r.BD_drive])
        assert _rank_ok(lengths[r.BD_drive], r.value, r.p, 0.01 * r.drives + 1e-9)


def test_conflicts_are_found_without_moving_whole_plays(spark, capsys):
    # Made-up plays: those of position 1 differ in which value is missing, those of 2 are equal, NaN included.
    rows = [{"season": 2010, "game_id": "g", "play_seq": seq, "drive": 1.0, **more} for seq, more in (
        (1, {"down": 1.0}), (1, {"ydstogo": 1.0}), (2, {"down": math.nan, "safety": 0.0}), (2, {"down": math.nan, "safety": -0.0}))]
    checked = audits.validate_plays(spark.createDataFrame(rows, RAW_PRO_PLAYS))
    checked.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert sorted((r.play_seq, r.rules) for r in checked.collect()) == [(1, ["conflicting order key"])] * 2 + [(2, [])] * 2
