"""Column helpers: buckets, NULL-aware sums, rounding, typing."""

import math

from pyspark.sql import functions as F
from pyspark.sql import types as T

from drivelab.functions.columns import (
    field_bucket, field_bucket_label, round_ratio_half_even, sum_or_null, sum_or_zero, whole_number,
)


def test_field_bucket_edges(spark):
    ys = [None, -1, 0, 1, 10, 11, 91, 100, 101]
    df = spark.createDataFrame([(y,) for y in ys], "y int")
    got = {r.y: (r.b, r.l) for r in df.select("y", field_bucket("y").alias("b"),
                                              field_bucket_label("y").alias("l")).collect()}
    assert got[None] == (None, None)
    assert got[-1] == (None, None)
    assert got[0] == (None, None)
    assert got[1] == (1, "1-10")
    assert got[10] == (1, "1-10")
    assert got[11] == (2, "11-20")
    assert got[91] == (10, "91-100")
    assert got[100] == (10, "91-100")
    assert got[101] == (None, None)


def test_whole_number_nan_and_null(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,), (-7.0,)], "x double")
    assert [r[0] for r in df.select(whole_number("x")).collect()] == [1, None, None, -7]


def test_sums(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), ("b", None), ("c", 2), ("c", 3)], "k string, v int")
    got = {r.k: (r.z, r.n) for r in df.groupBy("k").agg(
        sum_or_zero(F.col("v")).alias("z"), sum_or_null(F.col("v")).alias("n")).collect()}
    assert got == {"a": (1, None), "b": (0, None), "c": (5, 5)}


def test_round_half_even_exact_ties(spark):
    # 1/32 = 0.03125 is an exact tie at the 4th decimal: to even gives 0.0312.
    pairs = [(1, 32), (3, 32), (1, 3), (2, 3), (0, 5), (1, 0)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(round_ratio_half_even(F.col("n"), F.col("d"))).collect()]
    assert got == [0.0312, 0.0938, 0.3333, 0.6667, 0.0, None]
