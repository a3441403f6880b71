"""Toxicity scores from a linear classifier over character n-grams.

Features are the distinct character n-grams of a text, cut within words
(word ends count as a character).  Each feature is scaled by its naive Bayes
log-count ratio between toxic and clean texts, and a regularised logistic
model is fitted on the scaled features.

The model is fitted on at most ``per_class`` labelled texts of each class,
chosen by a hash of their id; every text of the table is scored, in full.
N-grams are counted on the executors: only those that tell the classes apart
reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivelab.session import ensure_checkpoint_dir

NGRAMS = (3, 4, 5, 6)
BUCKET_BITS = 22
PER_CLASS = 2000
MIN_TEXTS = 8
MAX_FEATURES = 1 << 15
_BLOCK = 1 << 20
_SPACE = np.uint32(32)


def ngram_buckets(text: str | None, known: np.ndarray | None = None) -> np.ndarray:
    """Distinct hash buckets of a text's character n-grams, in ascending order.

    ``known`` (one flag per bucket) leaves out all others early.
    """
    found = [np.empty(0, np.int32)]
    for start in range(0, len(text or ""), _BLOCK):  # a long text is read in overlapping blocks
        block = f" {text[start : start + _BLOCK + max(NGRAMS)].lower()} "
        chars = np.frombuffer(block.encode("utf-32-le", "surrogatepass"), np.uint32)
        buckets = _hashes(np.where(_letters(chars), chars, _SPACE))
        found.append(np.unique(buckets if known is None else buckets[known[buckets]]))
    return found[-1] if len(found) < 3 else np.unique(np.concatenate(found))


def _letters(chars: np.ndarray) -> np.ndarray:
    return ((chars >= 97) & (chars <= 122)) | (chars >= 0xC0)


def _hashes(chars: np.ndarray) -> np.ndarray:
    """Buckets of the n-grams that have no space but at their ends."""
    gap = np.concatenate([[0], np.cumsum(chars == _SPACE)])
    out, rolled = [], chars.astype(np.uint32)
    for n in range(2, max(NGRAMS) + 1):
        if len(chars) < n:
            break
        rolled = rolled[:-1] * np.uint32(0x01000193) ^ chars[n - 1 :]
        if n in NGRAMS:
            inner = gap[n - 1 : len(chars)] - gap[1 : len(chars) - n + 2]
            h = rolled[inner == 0] * np.uint32(0x9E3779B1) + np.uint32(n)
            h = (h ^ (h >> np.uint32(15))) * np.uint32(0x85EBCA77)
            out.append((h >> np.uint32(32 - BUCKET_BITS)).astype(np.int32))
    return np.concatenate(out) if out else np.empty(0, np.int32)


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted n-gram buckets with their weights, and the score of a text without any."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def scorer(self) -> Callable[[str | None], float]:
        """A function from a text to its log odds of being toxic."""
        known = np.zeros(1 << BUCKET_BITS, bool)
        known[self.buckets] = True

        def log_odds(text: str | None) -> float:
            hits = ngram_buckets(text, known)
            return self.intercept + float(self.weights[np.searchsorted(self.buckets, hits)].sum())

        return log_odds


def fit(texts: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic", per_class: int = PER_CLASS) -> ToxicityModel:
    """Learn from ``labels`` (id, 0/1 label); rows with a null id, null label or no text are left out.

    Without labels of both classes the model gives every text the share of
    toxic labels (0 without any label).
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    toxic, clean = counts.get(1, 0), counts.get(0, 0)
    order = F.xxhash64("id")
    chosen = known.where("toxic = 1").orderBy(order, "id").limit(per_class).unionAll(
        known.where("toxic = 0").orderBy(order, "id").limit(per_class))
    # At most 2 * per_class ids: small enough to send to every task at any input size.
    sample = texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null").join(
        F.broadcast(chosen), "id")
    ensure_checkpoint_dir(texts.sparkSession)
    read = sample.select("toxic", _buckets_udf()(F.col("text")).alias("buckets")).checkpoint()
    sizes = {r["toxic"]: r["count"] for r in read.groupBy("toxic").count().collect()}
    if toxic and clean and len(sizes) == 2:
        return _fit(read, sizes[1], sizes[0], toxic / clean)
    share = toxic / max(1, toxic + clean)
    share = min(max(share, 1e-6), 1 - 1e-6)
    return ToxicityModel(np.empty(0, np.int32), np.empty(0, np.float32), float(np.log(share / (1 - share))))


def _buckets_udf():
    @F.pandas_udf("array<int>")
    def buckets(text: pd.Series) -> pd.Series:
        return text.map(ngram_buckets)

    return buckets


def _fit(read: DataFrame, n_pos: int, n_neg: int, odds: float) -> ToxicityModel:
    """The model of the texts ``read`` (toxic, buckets), of which ``n_pos`` are toxic."""
    least = min(MIN_TEXTS, (n_pos + n_neg) // 4)
    counts = read.select("toxic", F.explode("buckets").alias("bucket")).groupBy("bucket").agg(
        F.sum("toxic").cast("float").alias("pos"), F.sum(1 - F.col("toxic")).cast("float").alias("neg")).where(
        F.col("pos") + F.col("neg") >= least).toArrow()
    known, pos, neg = (counts[name].to_numpy() for name in ("bucket", "pos", "neg"))
    order = np.argsort(known)
    known, pos, neg = known[order], pos[order], neg[order]
    # Keep the n-grams whose share differs most, in standard errors, between the classes.
    share = (pos + neg) / (n_pos + n_neg)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9) * (1 / n_pos + 1 / n_neg))
    strength = np.abs(pos / n_pos - neg / n_neg) / spread
    best = np.sort(np.argsort(-strength, kind="stable")[: min(MAX_FEATURES, int((strength >= 4).sum()))])
    keep, ratio = known[best], np.log((pos[best] + 1) / (n_pos + 2)) - np.log((neg[best] + 1) / (n_neg + 2))

    @F.pandas_udf("binary")
    def columns(buckets: pd.Series) -> pd.Series:
        return buckets.map(lambda b: np.flatnonzero(np.isin(keep, b)).astype(np.uint16).tobytes())

    rows = read.select("toxic", columns("buckets").alias("columns")).collect()
    hits = [np.frombuffer(r["columns"], np.uint16) for r in rows]
    row = np.repeat(np.arange(len(rows), dtype=np.int32), [len(h) for h in hits])
    labels = np.array([r["toxic"] for r in rows], np.float64)
    weights, intercept = _logistic(row, np.concatenate(hits), ratio, labels, len(rows))
    # The classes were sampled apart: restore their odds among all labels.
    intercept += np.log(odds) - np.log(n_pos / n_neg)
    return ToxicityModel(keep.astype(np.int32), (weights * ratio).astype(np.float32), float(intercept))


def _logistic(row, col, scale, y, n, penalty=1e-3, steps=300):
    """Accelerated gradient descent on the mean logistic loss with an L2 penalty."""
    value = scale[col].astype(np.float64)
    weights, bias = np.zeros(len(scale)), 0.0
    norm = np.bincount(row, value**2, minlength=n).max(initial=0) + 1
    rate = 4 / norm
    ahead, ahead_bias = weights, bias
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(row, value * ahead[col], minlength=n) + ahead_bias, -30, 30)))
        error = (p - y) / n
        new = ahead - rate * (np.bincount(col, value * error[row], minlength=len(scale)) + penalty * ahead)
        new_bias = ahead_bias - rate * error.sum()
        momentum = (step - 1) / (step + 2)
        ahead, ahead_bias = new + momentum * (new - weights), new_bias + momentum * (new_bias - bias)
        weights, bias = new, new_bias
    return weights, bias


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Score from 0 to 1 of each text; a null or empty text scores as one without known n-grams."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        log_odds = model.scorer()
        for texts in batches:
            logits = np.fromiter(map(log_odds, texts), float, len(texts))
            yield pd.Series(1 / (1 + np.exp(-logits)))

    return score(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text",
                   score_col: str = "toxicity") -> DataFrame:
    """All rows and columns of ``docs`` with a score column, which replaces one of that name."""
    return docs.withColumn(score_col, toxicity_score(model, F.col(text_col)))
