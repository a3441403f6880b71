"""Significance tests against brute-force versions on drive tables the tests build."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from drivelab.plans import stats as ST
from drivelab.plans.analyses import scoring_hit


def _drives(spark, cells):
    """cells: {(cohort, bucket, result): n} -> a made-up drive table with just the columns the tests read."""
    rows = [(c, b, r) for (c, b, r), n in cells.items() for _ in range(n)]
    return spark.createDataFrame(rows, "BD_drive string, starting_position string, drive_result string")


def _fisher_brute(a, b, c, d):
    n1, n2, k = a + b, c + d, a + c
    n = n1 + n2

    def p(x):
        return math.comb(k, x) * math.comb(n - k, n1 - x) / math.comb(n, n1)

    obs = p(a)
    return sum(p(x) for x in range(max(0, k - n2), min(k, n1) + 1) if p(x) <= obs * (1 + 1e-7))


@pytest.mark.parametrize("a,b,c,d", [(3, 7, 10, 40), (12, 5, 30, 60), (0, 9, 4, 4), (5, 0, 0, 5)])
def test_fisher_matches_enumeration(spark, a, b, c, d):
    drives = _drives(spark, {("BD_Drive", "1-10", "touchdown"): a, ("BD_Drive", "1-10", "no points"): b,
                             ("NBD_Drive", "1-10", "field goal"): c, ("NBD_Drive", "1-10", "no points"): d})
    r = ST.fisher_exact(spark, drives, scoring_hit()).first()
    assert r.p_value == pytest.approx(_fisher_brute(a, b, c, d), rel=1e-9, abs=1e-12)
    expected_or = (a * d) / (b * c) if b * c else None
    assert r.odds_ratio == (pytest.approx(expected_or) if expected_or is not None else None)


def test_log_factorial_accuracy(spark):
    df = spark.range(0, 400).select(F.col("id"), ST.log_factorial(F.col("id")).alias("lf"))
    for r in df.collect():
        assert r.lf == pytest.approx(math.lgamma(r.id + 1), rel=1e-12, abs=1e-9)


def test_permutation_close_to_fisher(spark):
    drives = _drives(spark, {("BD_Drive", "1-10", "touchdown"): 14, ("BD_Drive", "1-10", "no points"): 16,
                             ("NBD_Drive", "1-10", "touchdown"): 60, ("NBD_Drive", "1-10", "no points"): 140})
    perm = ST.permutation_test(spark, drives, scoring_hit()).first()
    fisher = ST.fisher_exact(spark, drives, scoring_hit()).first()
    assert perm.relabellings >= 2000
    assert perm.observed_gap == pytest.approx(14 / 30 - 60 / 200)
    assert abs(perm.p_value - fisher.p_value) < 0.03


def test_ztest_formula(spark):
    drives = _drives(spark, {("BD_Drive", "1-10", "touchdown"): 20, ("BD_Drive", "1-10", "no points"): 30,
                             ("NBD_Drive", "1-10", "touchdown"): 50, ("NBD_Drive", "1-10", "no points"): 150})
    r = ST.two_proportion_ztest(drives, scoring_hit()).first()
    p = 70 / 250
    se = math.sqrt(p * (1 - p) * (1 / 50 + 1 / 200))
    z = (0.4 - 0.25) / se
    assert r.z == pytest.approx(z)
    assert r.p_value == pytest.approx(math.erfc(abs(z) / math.sqrt(2)))


def test_ztest_empty_cohort(spark):
    drives = _drives(spark, {("NBD_Drive", "1-10", "touchdown"): 3, ("NBD_Drive", "1-10", "no points"): 4})
    r = ST.two_proportion_ztest(drives, scoring_hit()).first()
    assert r.bd_rate is None and r.z is None and r.p_value is None


def test_mantel_haenszel(spark):
    cells = {("BD_Drive", "1-10", "touchdown"): 4, ("BD_Drive", "1-10", "no points"): 2,
             ("NBD_Drive", "1-10", "touchdown"): 5, ("NBD_Drive", "1-10", "no points"): 9,
             ("BD_Drive", "61-70", "field goal"): 3, ("BD_Drive", "61-70", "no points"): 7,
             ("NBD_Drive", "61-70", "touchdown"): 6, ("NBD_Drive", "61-70", "no points"): 30,
             ("NBD_Drive", "91-100", "no points"): 5}
    r = ST.mantel_haenszel_odds_ratio(_drives(spark, cells), scoring_hit()).first()
    num = 4 * 9 / 20 + 3 * 30 / 46
    den = 2 * 5 / 20 + 7 * 6 / 46
    assert r.odds_ratio == pytest.approx(num / den)
    assert r.strata == 2


def _logistic_brute(X, y, iters=200):
    beta = np.zeros(X.shape[1])
    for _ in range(iters):
        mu = 1 / (1 + np.exp(-(X @ beta)))
        beta += np.linalg.solve(X.T @ (X * (mu * (1 - mu))[:, None]), X.T @ (y - mu))
    return beta


def test_logistic_matches_row_level_fit(spark):
    rnd = random.Random(5)
    buckets = ["1-10", "41-50", "71-80"]
    cells = {}
    for _ in range(600):
        c = rnd.choice(["BD_Drive", "NBD_Drive"])
        b = rnd.choice(buckets)
        p = 0.2 + (0.15 if c == "BD_Drive" else 0) + (0.3 if b == "1-10" else 0)
        r = "touchdown" if rnd.random() < p else "no points"
        cells[(c, b, r)] = cells.get((c, b, r), 0) + 1
    drives = _drives(spark, cells)
    got = {r.term: r for r in ST.logistic_score_model(spark, drives, scoring_hit()).collect()}
    rows = [(c, b, r) for (c, b, r), n in cells.items() for _ in range(n)]
    X = np.array([[1.0, c == "BD_Drive", b == "1-10", b == "41-50"] for c, b, _ in rows], dtype=float)
    y = np.array([r == "touchdown" for _, _, r in rows], dtype=float)
    beta = _logistic_brute(X, y)
    for term, value in zip(["intercept", "bd", "1-10", "41-50"], beta):
        assert got[term].coefficient == pytest.approx(value, abs=1e-6)
    assert got["intercept"].drives == 600
    assert set(got) == {"intercept", "bd", "1-10", "41-50"}


def test_logistic_separation_gives_null(spark):
    cells = {("BD_Drive", "1-10", "touchdown"): 5, ("NBD_Drive", "1-10", "touchdown"): 7,
             ("BD_Drive", "71-80", "touchdown"): 3, ("BD_Drive", "71-80", "no points"): 6,
             ("NBD_Drive", "71-80", "touchdown"): 4, ("NBD_Drive", "71-80", "no points"): 9}
    got = {r.term: r.coefficient for r in ST.logistic_score_model(spark, _drives(spark, cells), scoring_hit()).collect()}
    # Every drive starting 1-10 scores: that bucket's effect has no finite estimate.
    assert got["1-10"] is None
    assert got["bd"] is not None


def _model(spark, cells):
    return {r.term: r.coefficient for r in ST.logistic_score_model(spark, _drives(spark, cells), scoring_hit()).collect()}


# Odds 1:1 without and 3:1 after a big play, in two buckets.
_TWO_BUCKETS = {(c, b, r): n for b in ("1-10", "41-50") for c, r, n in [
    ("BD_Drive", "touchdown", 6), ("BD_Drive", "no points", 2), ("NBD_Drive", "touchdown", 4), ("NBD_Drive", "no points", 4)]}


def test_reference_bucket_that_never_scores_spoils_no_other_term(spark):
    got = _model(spark, _TWO_BUCKETS | {("BD_Drive", "71-80", "no points"): 5, ("NBD_Drive", "71-80", "no points"): 9})
    assert got["bd"] == pytest.approx(np.log(3), abs=1e-8)
    assert got["intercept"] is None and got["1-10"] is None and got["41-50"] is None


def test_reference_bucket_without_drives_leaves_the_big_play_effect(spark):
    got = _model(spark, _TWO_BUCKETS)
    assert got["bd"] == pytest.approx(np.log(3), abs=1e-8)
    assert got["intercept"] is None and got["1-10"] is None and set(got) == {"intercept", "bd", "1-10", "41-50"}


def test_unbounded_big_play_effect_leaves_comparable_buckets(spark):
    # No drive scores without a big play, so only the odds after one are known, and they compare.
    got = _model(spark, {("BD_Drive", "71-80", "touchdown"): 1, ("BD_Drive", "71-80", "no points"): 1,
                         ("NBD_Drive", "71-80", "no points"): 9, ("BD_Drive", "1-10", "touchdown"): 3,
                         ("BD_Drive", "1-10", "no points"): 1, ("NBD_Drive", "1-10", "no points"): 2})
    assert got["bd"] is None and got["intercept"] is None
    assert got["1-10"] == pytest.approx(np.log(3))
    assert _model(spark, {}) == {"intercept": None, "bd": None}


def test_bootstrap_interval_brackets_lift(spark):
    drives = _drives(spark, {("BD_Drive", "1-10", "touchdown"): 30, ("BD_Drive", "1-10", "no points"): 70,
                             ("NBD_Drive", "1-10", "touchdown"): 100, ("NBD_Drive", "1-10", "no points"): 400})
    r = ST.bootstrap_lift(spark, drives, scoring_hit()).first()
    assert r.lift == pytest.approx(0.3 / 0.2)
    assert r.lower < r.lift < r.upper
    assert r.replicates >= 4000


def test_trigger_lift_intervals_by_hand(spark):
    from drivelab.config import TRIGGERS
    from drivelab.plans.analyses import trigger_lift_intervals

    # Made-up drives: (cohort, trigger counts, result).  One drive follows two kinds,
    # one has a count of 2 (not a big-play drive for that kind), safety drives never score.
    spec = (
        [("BD_Drive", {"interception": 1}, "touchdown")] * 3
        + [("BD_Drive", {"interception": 1}, "no points")] * 2
        + [("BD_Drive", {"interception": 1, "fumble_lost": 1}, "field goal")]
        + [("BD_Drive", {"fumble_lost": 1}, "no points")] * 2
        + [("BD_Drive", {"safety": 1}, "no points")] * 2
        + [("NBD_Drive", {"fourth_down_failed": 2}, "touchdown")]
        + [("NBD_Drive", {}, "touchdown")] * 2
        + [("NBD_Drive", {}, "no points")] * 7
    )
    rows = [(c, *[k.get(t, 0) for t in TRIGGERS], r) for c, k, r in spec]
    schema = "BD_drive string, " + ", ".join(f"drive_after_{t} long" for t in TRIGGERS) + ", drive_result string"
    got = {r.trigger: r for r in trigger_lift_intervals(spark.createDataFrame(rows, schema)).collect()}
    assert list(got) == list(TRIGGERS)
    nbd_n, nbd_y = 10, 3
    for t in TRIGGERS:
        mine = [(k, r) for c, k, r in spec if k.get(t) == 1]
        n, y = len(mine), sum(r in ("touchdown", "field goal") for _, r in mine)
        row = got[t]
        assert (row.drives, row.hits, row.nbd_drives, row.nbd_hits) == (n, y, nbd_n, nbd_y)
        if n == 0:
            assert row.rate is None and row.lift is None
            continue
        lift = (y / n) / (nbd_y / nbd_n)
        assert row.lift == pytest.approx(lift)
        if y == 0:
            assert row.lift_low is None and row.lift_high is None
        else:
            se = math.sqrt(1 / y - 1 / n + 1 / nbd_y - 1 / nbd_n)
            assert row.lift_low == pytest.approx(lift * math.exp(-1.959963984540054 * se))
            assert row.lift_high == pytest.approx(lift * math.exp(1.959963984540054 * se))
