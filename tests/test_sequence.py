"""previous_row equals one global window, whatever the segment and block layout."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from drivelab.operators.sequence import nearest_row, previous_row


def _rows(seed, n):
    # Made-up ordered rows: seasons, sequence keys and positions chosen at random.
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = rnd.choice(["A1", "A2", "B", "UNK", "C7", "C8"])
        season = rnd.choice([2001, 2002])
        rows.append((season, g, rnd.randint(0, 40), i, rnd.choice([None, 0, 1])))
    return rows


@pytest.mark.parametrize("chars", [1, 7])
@pytest.mark.parametrize("block", [1, 3, 1 << 16])
@pytest.mark.parametrize("seed", [1, 2])
def test_matches_global_window(spark, seed, block, chars):
    rows = _rows(seed, 300)
    df = spark.createDataFrame(rows, "season int, g string, seq long, key long, v int")
    ours = previous_row(df, ("v",), segment=("season", "g"), seq="seq", ties=("key",), block=block,
                        group_chars=chars)
    got = {r.key: (None if r.prev is None else (r.prev.v,)) for r in ours.collect()}
    w = Window.orderBy("season", "g", "seq", "key")
    expected = {r.key: r.p for r in df.select("key", F.lag(F.struct("v")).over(w).alias("p")).collect()}
    expected = {k: (None if p is None else (p.v,)) for k, p in expected.items()}
    assert got == expected


def test_within_restarts_each_group(spark):
    rows = [(2001, "A", 1, 1, 1), (2001, "A", 2, 2, 0), (2001, "B", 1, 3, 1), (2002, "A", 1, 4, 1)]
    df = spark.createDataFrame(rows, "season int, g string, seq long, key long, v int")
    out = previous_row(df, ("v",), segment=("season", "g"), seq="seq", ties=("key",), within=("g",), block=1)
    got = {r.key: (None if r.prev is None else r.prev.v) for r in out.collect()}
    # "A" runs across seasons on its own; "B" starts fresh.
    assert got == {1: None, 2: 1, 3: None, 4: 0}


def test_null_value_kept_inside_struct(spark):
    rows = [(2001, "A", 1, 1, None), (2001, "A", 2, 2, 1)]
    df = spark.createDataFrame(rows, "season int, g string, seq long, key long, v int")
    out = {r.key: r.prev for r in previous_row(df, ("v",), segment=("season", "g"), seq="seq",
                                                 ties=("key",)).collect()}
    assert out[1] is None
    assert out[2] is not None and out[2].v is None


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["A", "B"]), st.integers(0, 5), st.sampled_from([0, 1])),
                min_size=1, max_size=30))
def test_property_any_input(spark, items):
    rows = [(2001, g, s, i, v) for i, (g, s, v) in enumerate(items)]
    df = spark.createDataFrame(rows, "season int, g string, seq long, key long, v int")
    ours = previous_row(df, ("v",), segment=("season", "g"), seq="seq", ties=("key",), block=2)
    got = {r.key: (None if r.prev is None else r.prev.v) for r in ours.collect()}
    ordered = sorted(rows, key=lambda r: (r[0], r[1], r[2], r[3]))
    expected = {r[3]: (ordered[i - 1][4] if i else None) for i, r in enumerate(ordered)}
    assert got == expected


def test_numeric_segment_key(spark):
    rows = [(2001, g, s, g * 100 + s, (g + s) % 2) for g in (5, 9, 4100, 9000) for s in range(3)]
    df = spark.createDataFrame(rows, "season int, g long, seq long, key long, v int")
    ours = previous_row(df, ("v",), segment=("season", "g"), seq="seq", ties=("key",), group_width=4096)
    got = {r.key: (None if r.prev is None else r.prev.v) for r in ours.collect()}
    ordered = sorted(rows, key=lambda r: (r[0], r[1], r[2], r[3]))
    assert got == {r[3]: (ordered[i - 1][4] if i else None) for i, r in enumerate(ordered)}


def test_packed_order_matches_struct_order(spark):
    from drivelab.operators.sequence import packed_order

    rows = [(2001, "A", s, k, 0) for s, k in [(None, 5), (None, 7), (-3, 1), (0, 2), (70000, 3), (70000, 4), (5, 9)]]
    rows += [(2002, "A", 1, 10, 0), (2000, "A", 99, 11, 0)]
    df = spark.createDataFrame(rows, "season int, g string, seq long, key long, v int")
    out = previous_row(df, ("v",), segment=("season", "g"), seq="seq", ties=("key",), position="pos")
    got = [r.key for r in out.orderBy(packed_order("season", "seq", "pos")).collect()]
    expected = [r[3] for r in sorted(rows, key=lambda r: (r[0], r[2] is not None, r[2] or 0, r[3]))]
    assert got == expected


def test_packed_order_refuses_out_of_range(spark):
    from pyspark.errors import PySparkException
    from pyspark.sql.utils import CapturedException

    from drivelab.operators.sequence import packed_order

    df = spark.createDataFrame([(1500, 1, 1)], "season int, seq long, pos int")
    with pytest.raises((PySparkException, CapturedException)):
        df.select(packed_order("season", "seq", "pos")).collect()


def test_packed_key_order_matches_struct_order(spark):
    from drivelab.operators.sequence import packed_key_order

    big, small = (1 << 63) - 1, -(1 << 63)
    rows = [(2001, s, k) for s, k in [(None, 5), (None, None), (-(1 << 40), 1), (0, small), (0, big), (0, None),
                                       ((1 << 40) - 2, 3), (5, 9), (5, -9)]]
    rows += [(None, 1, 1), (1800, 0, 0), (1800 + (1 << 15) - 2, 0, 0), (2002, None, big)]
    df = spark.createDataFrame(rows, "season int, seq long, key long")
    got = [tuple(r) for r in df.orderBy(packed_key_order("season", "seq", "key")).collect()]
    expected = [tuple(r) for r in df.orderBy(F.struct("season", "seq", "key")).collect()]
    assert got == expected


def test_packed_key_order_keeps_min_by_hash_based(spark):
    from drivelab.operators.sequence import packed_key_order

    df = spark.createDataFrame([(2001, "A", 3, 7, 1), (2001, "A", 2, 8, 2)], "season int, g string, seq long, key long, v int")
    agg = df.groupBy("g").agg(F.min_by("v", packed_key_order("season", "seq", "key")).alias("first_v"))
    plan = agg._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan
    assert agg.collect()[0].first_v == 2


@pytest.mark.parametrize("season, seq", [(1700, 1), (2001, 1 << 40), (2001, -(1 << 40) - 1)])
def test_packed_key_order_refuses_out_of_range(spark, season, seq):
    from pyspark.errors import PySparkException
    from pyspark.sql.utils import CapturedException

    from drivelab.operators.sequence import packed_key_order

    df = spark.createDataFrame([(season, seq, 1)], "season int, seq long, key long")
    with pytest.raises((PySparkException, CapturedException)):
        df.select(packed_key_order("season", "seq", "key")).collect()


@pytest.mark.parametrize("block", [1, 3, 1 << 16])
@pytest.mark.parametrize("following, itself", [(False, False), (False, True), (True, False), (True, True)])
@pytest.mark.parametrize("within", [(), ("season", "g")])
def test_nearest_row_with_a_condition_matches_global_window(spark, block, following, itself, within):
    # Made-up rows, some without a season, sequence key or position.
    rnd = random.Random(9)
    rows = [(rnd.choice([None, 2001, 2002, 2003]), rnd.choice([None, "A1", "A2", "B", "UNK"]),
             rnd.choice([None, *range(-5, 40)]), i, rnd.choice([None, 0, 1, 2])) for i in range(250)]
    df = spark.createDataFrame(rows, "season int, g string, seq long, key long, v int")
    ours = nearest_row(df, ("v", "key"), segment=("season", "g"), seq="seq", ties=("key",), within=within,
                       where=F.col("v") > 0, following=following, itself=itself, block=block, group_chars=1)
    got = {r.key: r.nearest and tuple(r.nearest) for r in ours.collect()}

    def sort_key(r):
        return tuple((x is not None, x or 0 if not isinstance(x, str) else x) for x in r[:4])

    ordered = sorted(rows, key=sort_key, reverse=following)
    expected = {}
    for i, r in enumerate(ordered):
        seen = [o for o in ordered[: i + itself] if (o[4] or 0) > 0 and (not within or o[:2] == r[:2])]
        expected[r[3]] = (seen[-1][4], seen[-1][3]) if seen else None
    assert got == expected


def test_rows_without_a_position_take_the_tail_before_them(spark):
    rows = [(2001, "A", 1, 1, 7), (2001, "B", None, 2, 8), (2001, "B", 4, 3, 9), (None, None, None, 4, 6)]
    df = spark.createDataFrame(rows, "season int, g string, seq long, key long, v int")
    out = previous_row(df, ("v",), segment=("season", "g"), seq="seq", ties=("key",))
    assert {r.key: r.prev and r.prev.v for r in out.collect()} == {4: None, 1: 6, 2: 7, 3: 8}


@pytest.mark.parametrize("following", [False, True])
def test_copies_are_marked_but_for_one(spark, following):
    rows = [(2001, "A", s, s or 0, 1) for s in (None, None, 1, 2, 2, 2, 70000, 70000)]
    df = spark.createDataFrame(rows, "season int, g string, seq long, key long, v int")
    out = nearest_row(df, ("v",), segment=("season", "g"), seq="seq", ties=("key",), following=following, copy="again")
    assert sorted((r.key, r.again) for r in out.collect()) == [
        (0, False), (0, True), (1, False), (2, False), (2, True), (2, True), (70000, False), (70000, True)]


def test_rows_are_shuffled_once_and_not_written(spark):
    df = spark.range(100).selectExpr("2001 AS season", "'A' AS g", "id AS seq", "id AS key", "1 AS v", "'wide' AS text")
    plan = previous_row(df, ("v",), segment=("season", "g"), seq="seq", ties=("key",))._jdf.queryExecution().executedPlan().toString()
    with_text = [line for line in plan.splitlines() if "text#" in line]
    assert not any("ExistingRDD" in line for line in with_text)
    assert sum("Exchange hashpartitioning" in line for line in plan.splitlines() if "seq#" in line) <= 1
