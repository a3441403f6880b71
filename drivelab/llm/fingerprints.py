"""Document fingerprints by winnowing.

A text is reduced to letters and digits in lower case.  Hashes of all its
``GRAM``-character runs are computed, and of every ``WINDOW`` neighbouring
hashes the smallest is kept, the rightmost if several are equal.  So any run
of ``GRAM + WINDOW - 1`` characters that two texts share leaves a common hash
in both fingerprints, at positions that show where it stands.

A fingerprint is text: 16 hexadecimal digits per kept hash (10 for the hash,
6 for its distance in characters from the one before), in text order.  Equal
texts have equal fingerprints.  A text of fewer than ``GRAM`` characters has
one hash of them all; a null or empty text has an empty fingerprint.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from drivelab.llm.text import mix

GRAM = 24
WINDOW = 40
_HASH_BITS = 40
_BLOCK = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _gram_hashes(chars: np.ndarray, gram: int) -> np.ndarray:
    """Hashes of all runs of ``gram`` characters, from runs of doubling length."""
    have, width, done = chars.astype(np.uint64) + np.uint64(1), 1, None
    todo, used = gram, 0
    while todo:
        if todo & 1:  # append a run of this length to what is done so far
            part = have[used : used + len(chars) - gram + 1]
            done = part.copy() if done is None else done * _STEP + part
            used += width
        todo >>= 1
        if todo:
            have = mix(have[:-width] * _STEP + have[width:])
            width *= 2
    return mix(done)


def winnow(text: str | None, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Kept hashes (40 bits) and their positions in the reduced text, in text order."""
    chars = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    kept_chars = np.flatnonzero(((chars >= 97) & (chars <= 122)) | ((chars >= 48) & (chars <= 57)) | (chars >= 0xAA))
    chars = chars[kept_chars] if len(kept_chars) else chars
    if not len(chars):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    hashes, places = [], []
    gram = min(gram, len(chars))
    for start in range(0, max(1, len(chars) - gram - window + 2), _BLOCK):  # a long text is read in overlapping blocks
        h = _gram_hashes(chars[start : start + _BLOCK + gram + window - 2], gram) >> np.uint64(64 - _HASH_BITS)
        # One number orders by hash, then from right to left.
        low = h << np.uint64(64 - _HASH_BITS) | np.uint64(0xFFFFFF) - np.arange(len(h), dtype=np.uint64)
        width, want = 1, min(window, len(h))
        while 2 * width <= want:
            low = np.minimum(low[:-width], low[width:])
            width *= 2
        if width < want:
            low = np.minimum(low[: len(low) - (want - width)], low[want - width :])
        at = np.unique(np.int64(0xFFFFFF) - (low & np.uint64(0xFFFFFF)).astype(np.int64))
        hashes.append(h[at])
        places.append(at + start)
    where, first = np.unique(np.concatenate(places), return_index=True)
    return np.concatenate(hashes)[first], where


def fingerprint_text(text: str | None) -> str:
    hashes, places = winnow(text)
    step = np.minimum(np.diff(places, prepend=0), 0xFFFFFF).astype(np.uint64)
    return (hashes << np.uint64(24) | step).astype(">u8").tobytes().hex()


def likeness_of(a: str | None, b: str | None) -> float:
    """Share of two fingerprints' distinct hashes that stand in both; 1 for equal ones.

    Texts that have half of their characters in common come to about one half.
    """
    if (a or "") == (b or ""):
        return 1.0
    x, y = (np.unique(np.frombuffer(bytes.fromhex(f or ""), ">u8").astype(np.uint64) >> np.uint64(24)) for f in (a, b))
    common = len(np.intersect1d(x, y, assume_unique=True))
    return 2 * common / (len(x) + len(y))


def fingerprint(text: Column) -> Column:
    """Fingerprints of a column of texts."""

    @F.pandas_udf("string")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return texts.map(fingerprint_text)

    return fingerprints(text)


def likeness(a: Column, b: Column) -> Column:
    """How alike two columns of fingerprints are, from 0 to 1."""

    @F.pandas_udf("double")
    def compare(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([likeness_of(x, y) for x, y in zip(left, right, strict=True)], dtype="float64")

    return compare(a, b)
