"""Significance tests and models of the cohort comparison.

Every test here depends on the drives only through a few counts (hits and
drives per cohort, possibly per starting bucket).  Spark computes those counts
over the whole drive table; the counts (a bounded handful of rows) then feed
the statistic.  Where the statistic needs many draws (permutation, bootstrap)
or a long sum (Fisher's exact test), the work is spread over Spark tasks with
``spark.range`` so it grows with the data without landing in one task.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drivelab.functions.columns import FIELD_POSITION_LABELS, ratio

# ln(k!) for k = 0..9, below the range where Stirling's series is accurate to 1e-10.
_SMALL_LOG_FACTORIALS = tuple(math.lgamma(k + 1) for k in range(10))


def log_factorial(n: F.Column) -> F.Column:
    """ln(n!) as a Spark expression: exact table below 10, Stirling's series (error < 1e-10) above."""
    x = n.cast("double")
    stirling = (
        x * F.log(x) - x + 0.5 * F.log(2 * math.pi * x)
        + 1 / (12 * x) - 1 / (360 * F.pow(x, 3)) + 1 / (1260 * F.pow(x, 5))
    )
    table = F.array(*[F.lit(v) for v in _SMALL_LOG_FACTORIALS])
    return F.when(n < 10, F.element_at(table, (n + 1).cast("int"))).otherwise(stirling)


def cohort_counts(drives: DataFrame, hit: F.Column, keys=()) -> DataFrame:
    """Per key: a = BD hits, b = BD misses, c = NBD hits, d = NBD misses."""
    bd = F.col("BD_drive") == "BD_Drive"
    nbd = F.col("BD_drive") == "NBD_Drive"
    h = F.coalesce(hit, F.lit(False))
    return drives.groupBy(*keys).agg(
        F.count_if(bd & h).alias("a"), F.count_if(bd & ~h).alias("b"),
        F.count_if(nbd & h).alias("c"), F.count_if(nbd & ~h).alias("d"),
    )


def _one_row(drives: DataFrame, hit: F.Column) -> tuple[int, int, int, int]:
    r = cohort_counts(drives, hit).first()
    return int(r.a), int(r.b), int(r.c), int(r.d)


def fisher_exact(spark: SparkSession, drives: DataFrame, hit: F.Column, slack: float = 1e-7) -> DataFrame:
    """Two-sided Fisher exact test of cohort by hit, and the sample odds ratio.

    With all margins fixed, the BD hit count x runs over its support; each
    table's log-probability is a sum of log factorials.  The support is split
    over tasks; tables no more probable than the observed one are summed.
    """
    a, b, c, d = _one_row(drives, hit)
    schema = "p_value double, odds_ratio double"
    odds = (a * d) / (b * c) if b * c else None
    k, n_bd, n = a + c, a + b, a + b + c + d
    if n_bd == 0 or n_bd == n:
        return spark.createDataFrame([(1.0, odds)], schema)
    lo, hi = max(0, k - (n - n_bd)), min(k, n_bd)

    def log_p(x: F.Column) -> F.Column:
        lf = log_factorial
        return (lf(F.lit(k)) + lf(F.lit(n - k)) + lf(F.lit(n_bd)) + lf(F.lit(n - n_bd)) - lf(F.lit(n))
                - lf(x) - lf(F.lit(k) - x) - lf(F.lit(n_bd) - x) - lf(F.lit(n - n_bd - k) + x))

    parts = max(1, min(64, (hi - lo + 1) // 100_000 + 1))
    support = spark.range(lo, hi + 1, numPartitions=parts).select(log_p(F.col("id")).alias("lp"))
    observed = log_p(F.lit(a))
    p = (
        support.where(F.col("lp") <= observed + F.lit(math.log1p(slack)))
        .agg(F.coalesce(F.sum(F.exp("lp")), F.lit(0.0)).alias("p"))
    )
    return p.select(F.least(F.col("p"), F.lit(1.0)).alias("p_value"), F.lit(odds).cast("double").alias("odds_ratio"))


def permutation_test(spark: SparkSession, drives: DataFrame, hit: F.Column, relabellings: int = 20_000,
                     seed: int = 7) -> DataFrame:
    """Permutation test of the BD-minus-NBD hit-rate gap.

    Relabelling drives at random while keeping the number of BD labels
    changes the gap only through how many hits land in the BD group, and that
    number follows the hypergeometric law exactly.  Each task therefore draws
    its share of relabellings from that law, which is the permutation
    distribution itself, without copying the drive table per relabelling.
    """
    a, b, c, d = _one_row(drives, hit)
    n_bd, n_nbd, hits = a + b, c + d, a + c
    schema = "observed_gap double, p_value double, relabellings bigint"
    if n_bd == 0 or n_nbd == 0:
        return spark.createDataFrame([(None, None, relabellings)], schema)
    observed = a / n_bd - c / n_nbd

    def draw(batches):
        for pdf in batches:
            for part in pdf["id"]:
                rng = np.random.default_rng([seed, int(part)])
                x = draw_hypergeometric(rng, hits, n_bd + n_nbd - hits, n_bd, per_task)
                gap = x / n_bd - (hits - x) / n_nbd
                yield pd.DataFrame({"extreme": [int(np.sum(np.abs(gap) >= abs(observed) - 1e-12))],
                                    "draws": [per_task]})

    tasks = 16
    per_task = -(-relabellings // tasks)
    counts = spark.range(tasks, numPartitions=tasks).mapInPandas(draw, "extreme long, draws long")
    return counts.agg(
        F.lit(observed).alias("observed_gap"),
        (F.sum("extreme") / F.sum("draws")).alias("p_value"),
        F.sum("draws").alias("relabellings"),
    )


def draw_hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int, size: int) -> np.ndarray:
    """Numbers of good items among ``drawn`` ones, for counts of any size.

    Probabilities relative to the mode follow from the ratio of neighbours;
    values beyond 12 standard deviations are too rare to matter.
    """
    total = good + bad
    low, high = max(0, drawn - bad), min(good, drawn)
    mode = min(max((drawn + 1) * (good + 1) // (total + 2), low), high)
    spread = math.sqrt(drawn / total * good / total * bad * max(total - drawn, 0) / max(total - 1, 1))
    reach = int(12 * spread) + 12
    low, high = max(low, mode - reach), min(high, mode + reach)
    x = np.arange(low, high, dtype=np.float64)
    steps = np.log((good - x) * (drawn - x)) - np.log((x + 1) * (bad - drawn + x + 1))
    weights = np.concatenate([[0.0], np.cumsum(steps)])
    share = np.cumsum(np.exp(weights - weights.max()))
    return low + np.minimum(np.searchsorted(share / share[-1], rng.random(size), side="right"), high - low)


def bootstrap_lift(spark: SparkSession, drives: DataFrame, hit: F.Column, replicates: int = 4000,
                   level: float = 0.95, seed: int = 11) -> DataFrame:
    """Percentile bootstrap interval of lift = BD hit rate / NBD hit rate.

    Resampling n drives with replacement draws the four cohort-by-hit cell
    counts from a multinomial law with the observed cell shares; the lift of
    a resample depends on nothing else.  Replicates are drawn in parallel
    tasks and their lifts' quantiles taken with Spark's exact percentile.
    """
    a, b, c, d = _one_row(drives, hit)
    n = a + b + c + d
    lift = (a / (a + b)) / (c / (c + d)) if (a + b) and (c + d) and c else None
    probs = [v / n for v in (a, b, c, d)] if n else [0.25] * 4

    def draw(batches):
        for pdf in batches:
            for part in pdf["id"]:
                rng = np.random.default_rng([seed, int(part)])
                m = rng.multinomial(n, probs, size=per_task)
                bd_rate = np.divide(m[:, 0], m[:, 0] + m[:, 1], out=np.full(per_task, np.nan),
                                    where=(m[:, 0] + m[:, 1]) > 0)
                nbd_rate = np.divide(m[:, 2], m[:, 2] + m[:, 3], out=np.full(per_task, np.nan),
                                     where=(m[:, 2] + m[:, 3]) > 0)
                lifts = np.divide(bd_rate, nbd_rate, out=np.full(per_task, np.nan),
                                  where=np.nan_to_num(nbd_rate) > 0)
                yield pd.DataFrame({"lift": lifts})

    tasks = 16
    per_task = -(-replicates // tasks)
    draws = spark.range(tasks, numPartitions=tasks).mapInPandas(draw, "lift double")
    alpha = (1 - level) / 2
    finite = F.when(~F.isnan("lift"), F.col("lift"))
    return draws.agg(
        F.lit(lift).cast("double").alias("lift"),
        F.percentile(finite, alpha).alias("lower"),
        F.percentile(finite, 1 - alpha).alias("upper"),
        F.count(finite).alias("replicates"),
        F.lit(level).alias("level"),
    )


def two_proportion_ztest(drives: DataFrame, hit: F.Column) -> DataFrame:
    """Two-proportion z-test of BD against NBD hit rates (pooled standard error)."""
    counts = cohort_counts(drives, hit)
    n1, n2 = F.col("a") + F.col("b"), F.col("c") + F.col("d")
    p = ratio(F.col("a") + F.col("c"), n1 + n2)
    se = F.sqrt(p * (1 - p) * (F.try_divide(F.lit(1.0), n1) + F.try_divide(F.lit(1.0), n2)))
    z = F.when((n1 > 0) & (n2 > 0) & (se > 0), (ratio(F.col("a"), n1) - ratio(F.col("c"), n2)) / se)
    # Two-sided normal tail 2(1 - Phi(|z|)) = erfc(|z| / sqrt 2), via a Python
    # helper on the single result row (Spark has no erfc).
    return counts.select(
        ratio(F.col("a"), n1).alias("bd_rate"), ratio(F.col("c"), n2).alias("nbd_rate"), z.alias("z"),
    ).withColumn("p_value", _normal_two_sided(F.col("z")))


@F.pandas_udf(T.DoubleType())
def _normal_two_sided(z: pd.Series) -> pd.Series:
    return z.map(lambda v: None if pd.isna(v) else math.erfc(abs(v) / math.sqrt(2.0))).astype("float64")


def mantel_haenszel_odds_ratio(drives: DataFrame, hit: F.Column) -> DataFrame:
    """Odds ratio of a hit for BD drives, pooled over starting buckets (Mantel-Haenszel)."""
    per = cohort_counts(drives, hit, ["starting_position"]).withColumn(
        "n", F.col("a") + F.col("b") + F.col("c") + F.col("d"))
    return per.agg(
        ratio(F.sum(F.col("a").cast("double") * F.col("d") / F.col("n")),
              F.sum(F.col("b").cast("double") * F.col("c") / F.col("n")))
        .alias("odds_ratio"),
        F.count_if((F.col("a") + F.col("b") > 0) & (F.col("c") + F.col("d") > 0)).alias("strata"),
    )


def logistic_score_model(spark: SparkSession, drives: DataFrame, hit: F.Column, reference: str = "71-80") -> DataFrame:
    """Unpenalised logistic regression of a hit on cohort and starting bucket.

    All features are indicators, so the likelihood depends on the data only
    through hits and drives per (cohort, bucket) cell: at most 20 rows, which
    Spark aggregates over the whole table.  A term whose estimate runs off to
    infinity (separation) or that the data cannot identify has a null coefficient.
    """
    cells = (
        drives.groupBy("BD_drive", "starting_position")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.coalesce(hit, F.lit(False))).alias("y"))
        .collect()
    )
    # Per bucket: drives and hits of the other cohort, then of the big-play cohort.
    buckets = {r.starting_position: [0, 0, 0, 0] for r in cells}
    for r in cells:
        at = 2 * (r.BD_drive == "BD_Drive")
        buckets[r.starting_position][at : at + 2] = r.n, r.y
    bd, levels = _bucket_levels(buckets)

    def against_reference(bucket: str) -> float | None:
        (kind, value), (base_kind, base) = levels.get(bucket, (None, 0.0)), levels.get(reference, (None, 0.0))
        return value - base if kind is not None and kind == base_kind else None

    kind, value = levels.get(reference, (None, 0.0))
    rows = [("intercept", value if kind == "other" else None, sum(n + m for n, _, m, _ in buckets.values())),
            ("bd", bd, sum(m for _, _, m, _ in buckets.values()))]
    rows += [(b, against_reference(b), buckets[b][0] + buckets[b][2]) for b in FIELD_POSITION_LABELS
             if b != reference and b in buckets]
    return spark.createDataFrame(rows, "term string, coefficient double, drives bigint")


def _bucket_levels(buckets: dict[str, list[int]]) -> tuple[float | None, dict[str, tuple[str, float]]]:
    """The big-play effect (None without a finite estimate) and the log-odds of each bucket that has finite ones.

    Every bucket has its own level here, so a reference bucket that never or always
    scores spoils no other estimate.  Without a finite effect only the log-odds of
    one cohort can be known; ``other`` or ``bd`` tells which, and only levels of one kind can be compared.
    """
    mixed = {b: c for b, c in buckets.items() if 0 < c[1] + c[3] < c[0] + c[2]}
    both = [c for c in mixed.values() if c[0] and c[2]]
    # The effect grows without bound unless some bucket has a miss after a big play and a hit without one, and alike downwards.
    bounded_above = any(y1 < n1 and y0 > 0 for n0, y0, n1, y1 in both)
    bounded_below = any(y1 > 0 and y0 < n0 for n0, y0, n1, y1 in both)
    if not (bounded_above and bounded_below):
        levels = {}
        for bucket, (n0, y0, n1, y1) in mixed.items():
            if 0 < y0 < n0:
                levels[bucket] = "other", math.log(y0 / (n0 - y0))
            elif 0 < y1 < n1:
                levels[bucket] = "bd", math.log(y1 / (n1 - y1))
        return None, levels
    names = list(mixed)
    X = np.array([[*(float(b == c) for c in names), float(after)] for b in names for after in (0, 1)])
    n = np.array([mixed[b][2 * after] for b in names for after in (0, 1)], float)
    y = np.array([mixed[b][2 * after + 1] for b in names for after in (0, 1)], float)
    beta = _newton_logistic(X, n, y)
    return float(beta[-1]), {b: ("other", float(v)) for b, v in zip(names, beta)}


def _newton_logistic(X: np.ndarray, n: np.ndarray, y: np.ndarray, max_iter: int = 200) -> np.ndarray:
    """The finite maximum of a binomial-logit likelihood, by Newton's method with shorter steps where it overshoots."""
    def likelihood(b: np.ndarray) -> float:
        eta = X @ b
        return float(y @ eta - n @ np.logaddexp(0, eta))

    beta = np.zeros(X.shape[1])
    for _ in range(max_iter):
        mu = 1 / (1 + np.exp(-(X @ beta)))
        step = np.linalg.lstsq(X.T @ (X * (n * mu * (1 - mu))[:, None]), X.T @ (y - n * mu), rcond=None)[0]
        while likelihood(beta + step) < likelihood(beta) - 1e-9 and np.abs(step).max() > 1e-12:
            step = step / 2
        beta = beta + step
        if np.abs(step).max() < 1e-11:
            break
    return beta
