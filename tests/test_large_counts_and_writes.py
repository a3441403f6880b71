"""Counts beyond what small data reach, and tables written again."""
import numpy as np
from pyspark.sql import functions as F

from drivelab.plans import stats
from drivelab.sources import plays


def test_hypergeometric_draws_match_numpy_and_take_any_count():
    rng = np.random.default_rng(3)
    mine = stats.draw_hypergeometric(rng, 60, 140, 50, 200_000)
    theirs = rng.hypergeometric(60, 140, 50, 200_000)
    assert abs(mine.mean() - theirs.mean()) < 0.05 and abs(mine.std() - theirs.std()) < 0.05
    big = stats.draw_hypergeometric(rng, 4 * 10**9, 6 * 10**9, 10**9, 1000)
    assert abs(big.mean() / (4 * 10**8) - 1) < 1e-3
    assert stats.draw_hypergeometric(rng, 0, 5, 3, 4).tolist() == [0] * 4
    assert stats.draw_hypergeometric(rng, 5, 0, 3, 4).tolist() == [3] * 4


def test_a_season_without_rows_is_gone_after_the_next_write(spark, tmp_path):
    path = str(tmp_path / "plays")
    rows = spark.createDataFrame([(1, 2001), (2, 2002)], "play_key long, season int")
    plays.write_by_season(rows, path)
    plays.write_by_season(rows.where("season = 2001"), path)
    assert [r.season for r in spark.read.parquet(path).collect()] == [2001]


def test_tsv_keeps_outer_spaces(spark, tmp_path):
    path = str(tmp_path / "tsv")
    plays.write_tsv(spark.createDataFrame([(" A ",)], "name string"), path)
    assert plays.read_tsv(spark, path, "name string").collect()[0].name == " A "


def test_text_moment_is_read_in_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = spark.range(1).select(F.lit("2015-01-01 00:00:00").cast("timestamp").cast("long").alias("t")).collect()[0].t
        assert got == 1420088400
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
