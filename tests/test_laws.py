"""Laws that relate jobs to each other, and checks of the physical plans."""

import os

import pytest
from pyspark.sql import functions as F

from drivelab import studies
from drivelab.plans import analyses as A
from drivelab.plans import corrections as C
from drivelab.plans import drives as D
from drivelab.sources import plays as S


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def _rows(df):
    return sorted((tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in df.collect()),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


def test_shares_sum_to_one_and_counts_to_drives(spark, small):
    drives = studies.drive_table(spark, small)
    n = drives.count()
    dist = A.drive_result_distribution(drives)
    assert dist.agg(F.sum("count")).first()[0] == n
    for r in dist.groupBy("BD_drive").agg(F.sum("success_rate").alias("s")).collect():
        assert r.s == pytest.approx(1.0)
    for r in A.start_position_distribution(drives).groupBy("BD_drive").agg(F.sum("share").alias("s")).collect():
        assert r.s == pytest.approx(1.0)
    for r in A.position_adjusted_results(drives).groupBy("BD_drive").agg(F.sum("adjusted_rate").alias("s")).collect():
        assert r.s == pytest.approx(1.0)


def test_game_scope_keeps_drive_keys(spark, small):
    g = studies.drive_table(spark, small).select(*D.DRIVE_KEYS)
    s = studies.drive_table_game_scope(spark, small).select(*D.DRIVE_KEYS)
    assert _rows(g) == _rows(s)


def test_with_zeros_agrees_with_success_rate(spark, small):
    a = studies.first_series_success_rate(spark, small).select(
        "starting_position", "BD_drive", "count", "success_rate")
    b = studies.first_series_success_with_zeros(spark, small).where("successes > 0").select(
        "starting_position", "BD_drive", F.col("successes").alias("count"), "success_rate")
    assert _rows(a) == _rows(b)


def test_ingest_round_trip(spark, small):
    raw = S.read_raw_pro_plays(spark, os.path.join(small, "pro_plays.parquet"), S.PRO_SEASONS)
    typed = studies.ingest_pro_plays(spark, small)
    back = typed.select(*[F.col(c).cast(raw.schema[c].dataType).alias(c) for c in raw.columns])
    nan_as_null = raw.select(*[F.when(~F.isnan(c), F.col(c)).alias(c) if raw.schema[c].dataType.typeName() == "double"
                               else F.col(c) for c in raw.columns])
    assert back.exceptAll(nan_as_null).count() == 0 and nan_as_null.exceptAll(back).count() == 0
    # A rerun leaves one copy of each season.
    n = typed.count()
    assert studies.ingest_pro_plays(spark, small).count() == n


def test_tsv_round_trip(spark, small):
    assert _rows(studies.export_drive_table_tsv(spark, small)) == _rows(studies.drive_table(spark, small))


def test_refresh_equals_drive_table_of_corrected_plays(spark, small):
    raw = S.read_raw_pro_plays(spark, os.path.join(small, "pro_plays.parquet"))
    updates = S.read_play_updates(spark, os.path.join(small, "pro_play_updates.parquet"))
    corrected = C.apply_corrections(raw, updates).where(F.col("season").isin(list(S.PRO_SEASONS)))
    expected = D.drive_table(S.type_pro_plays(corrected))
    got = studies.refresh_drive_table(spark, small)
    assert _rows(got) == _rows(expected)
    assert _rows(studies.refresh_drive_table(spark, small)) == _rows(expected)


def test_corrections_idempotent_and_order_free(spark, small):
    raw = S.read_raw_pro_plays(spark, os.path.join(small, "pro_plays.parquet"))
    updates = S.read_play_updates(spark, os.path.join(small, "pro_play_updates.parquet"))
    once = C.apply_corrections(raw, updates)
    twice = C.apply_corrections(once, updates)
    shuffled = C.apply_corrections(raw, updates.repartition(7, "update_id").orderBy(F.rand(3)))
    assert _rows(once) == _rows(twice) == _rows(shuffled)


def test_study_writes_its_tables(spark, small, tmp_path):
    out = str(tmp_path / "study")
    got = studies.big_defense_drive_study(spark, small, out=out)
    assert _rows(got) == _rows(studies.drive_result_distribution(spark, small))
    written = spark.read.parquet(os.path.join(out, "first_play_by_position"))
    assert _rows(written) == _rows(studies.first_play_by_position(spark, small))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_drive_table_plan_stays_in_the_jvm(spark, small):
    plan = _plan(studies.drive_table(spark, small))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_season_filter_reaches_the_scan(spark, small):
    plan = _plan(studies.pro_plays(spark, small, (2015, 2016)))
    assert "PushedFilters: [IsNotNull(season), In(season, [2015,2016])" in plan or "In(season, [2015,2016])" in plan


def test_projection_is_pruned(spark, small):
    plan = _plan(studies.qualifying_plays(spark, small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "desc" not in scan and "posteam" not in scan
