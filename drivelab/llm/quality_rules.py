"""Quality filter: an ordered list of readable rules, learned from labelled documents.

Each text is reduced to a few counts.  Sequential covering then learns rules
that recognise low quality: a rule is grown condition by condition on one
part of the labelled rows, cut back on the other, and accepted only if it is
precise there; the rows that it covers leave, and the next rule is learned.
The list becomes one Spark ``CASE WHEN`` expression over the counts.

A null text counts as empty.  Rules are learned from at most ``per_class``
labelled rows of each class, chosen by a hash of their id.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivelab.llm.text import split_words, window_hashes, word_hashes

PER_CLASS = 3000
REPEAT_WORDS = 8
SYMBOLS = b"#*$%&|<>"
_SPACES = b" \t\n\r\x0b\x0c"
_UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_DIGITS = b"0123456789"
_MARKS = b".,;:!?"

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_echo_words",
          "n_upper", "n_digits", "n_marks"]

# What the learned rules may test, as Spark SQL over the counts.
FEATURES = {
    "words": "n_words",
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "echo_share": "n_echo_words / greatest(n_words, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
}


def repeated_words(hashes: np.ndarray, width: int = REPEAT_WORDS) -> int:
    """Number of words in ``width``-word windows that occur at least twice."""
    windows = window_hashes(hashes, width)
    if not len(windows):
        return 0
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(windows, twice))
    # Each window adds the words that the one before it didn't hold.
    return int(np.minimum(np.diff(starts), width).sum()) + width


def count_text(text: str | None) -> tuple[int, ...]:
    """The ``COUNTS`` of one text.

    Words of ``n_repeat_words`` stand in 8-word windows found twice or more;
    ``n_dup_lines`` counts lines with a word that equal an earlier line;
    ``n_echo_words`` counts words equal to the word before them.
    """
    words = split_words(text)
    if not words:
        return (0,) * len(COUNTS)
    raw = text.encode("utf-8", "surrogatepass")
    lines = [line for line in raw.split(b"\n") if line.strip(_SPACES)]
    hashes = word_hashes(words)

    def among(chars: bytes) -> int:
        return len(raw) - len(raw.translate(None, chars))

    return (len(words), len(text) - among(_SPACES), among(SYMBOLS), len(lines) - len(set(lines)),
            repeated_words(hashes), len(lines), int((hashes[1:] == hashes[:-1]).sum()),
            among(_UPPER), among(_DIGITS), among(_MARKS))


def with_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the ``COUNTS`` as long columns, which replace columns of the same names."""

    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS))
    def counts(text: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(list(map(count_text, text)), columns=COUNTS, dtype="int64")

    rest = [F.col(f"`{c}`") for c in docs.columns if c not in COUNTS]
    return docs.select(*rest, counts(F.col(text_col)).alias("__counts")).select(*rest, "__counts.*")


@dataclass(frozen=True)
class Rule:
    """Reject a text if all conditions (feature, ">=" or "<=", threshold) hold."""

    conditions: tuple[tuple[str, str, float], ...]
    precision: float = field(default=1.0, compare=False)

    def sql(self) -> str:
        return " AND ".join(f"{FEATURES[f]} {op} {value!r}D" for f, op, value in self.conditions)

    def __str__(self) -> str:
        return " and ".join(f"{f} {op} {value:g}" for f, op, value in self.conditions)


def verdict(rules: list[Rule]) -> Column:
    """The text of the first rule that holds, over columns named as ``COUNTS``; null if none does."""
    out = F.lit(None).cast("string")
    for rule in reversed(rules):
        out = F.when(F.expr(rule.sql()), F.lit(str(rule))).otherwise(out)
    return out


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", per_class: int = PER_CLASS) -> list[Rule]:
    """Rules that recognise label 0; none without labels of both classes.

    Labels with a null id or label, or without a document, are left out.
    """
    known = labels.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("good"))
    order = F.xxhash64("id")
    chosen = known.where("good = 0").orderBy(order, "id").limit(per_class).unionAll(
        known.where("good = 1").orderBy(order, "id").limit(per_class))
    # At most 2 * per_class ids: small enough to send to every task at any input size.
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    features = [F.expr(sql).cast("double").alias(name) for name, sql in FEATURES.items()]
    rows = with_counts(sample).select("id", "good", *features).toPandas().sort_values(
        ["id", *FEATURES], ignore_index=True)
    return cover(rows[list(FEATURES)].to_numpy(), rows["good"].to_numpy() == 0)


def cover(x: np.ndarray, bad: np.ndarray, min_precision: float = 0.9, max_rules: int = 20) -> list[Rule]:
    """Sequential covering of the ``bad`` rows of a feature matrix (columns as in ``FEATURES``)."""
    names, rules = list(FEATURES), []
    part = np.random.default_rng(7).random(len(bad)) < 2 / 3
    left = np.ones(len(bad), bool)
    while len(rules) < max_rules and (bad & left & part).any():
        conditions = _grow(x[left & part], bad[left & part])
        conditions, precision = _prune(conditions, x[left & ~part], bad[left & ~part])
        if not conditions or precision < min_precision:
            break
        rules.append(Rule(tuple((names[f], op, float(v)) for f, op, v in conditions), precision))
        left &= ~_holds(conditions, x)
    return rules


def _holds(conditions, x: np.ndarray) -> np.ndarray:
    out = np.ones(len(x), bool)
    for f, op, value in conditions:
        out &= x[:, f] >= value if op == ">=" else x[:, f] <= value
    return out


def _grow(x: np.ndarray, bad: np.ndarray, most: int = 4) -> list[tuple[int, str, float]]:
    """Add the condition of the highest information gain until only bad rows are covered."""
    conditions = []
    while len(conditions) < most and bad.any() and not bad.all():
        before, best = np.log2(bad.mean()), (1e-9, None)
        for f in range(x.shape[1]):
            for value in np.unique(np.quantile(x[:, f], np.linspace(0, 1, 101))):
                for op in (">=", "<="):
                    hit = x[:, f] >= value if op == ">=" else x[:, f] <= value
                    p, n = np.count_nonzero(hit & bad), np.count_nonzero(hit)
                    if p and (gain := p * (np.log2(p / n) - before)) > best[0]:
                        best = (gain, (f, op, value))
        if best[1] is None:
            break
        conditions.append(best[1])
        hit = _holds(conditions[-1:], x)
        x, bad = x[hit], bad[hit]
    return conditions


def _prune(conditions, x: np.ndarray, bad: np.ndarray):
    """The leading conditions that do best on rows not used for growing, and their precision there."""
    best, kept, precision = -2.0, [], 0.0
    for k in range(1, len(conditions) + 1):
        hit = _holds(conditions[:k], x)
        n, p = np.count_nonzero(hit), np.count_nonzero(hit & bad)
        if n and (value := (2 * p - n) / n) > best:
            best, kept, precision = value, conditions[:k], p / n
    return kept, precision
