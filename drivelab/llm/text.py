"""Words, hashes and shingles shared by the text operators.

A word is a run of characters other than space and the control characters
tab to carriage return.  Hashes are 64-bit and the same in every process.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import SparkSession

SHINGLE_WORDS = 5
_ROLL = np.uint64(0x9E3779B97F4A7C15)


def split_words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8; none for a null or blank text."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values; each seed gives another hash function."""
    x = x + np.uint64((seed * 0xD1B54A32D192ED03 + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash per run of ``width`` neighbouring hashes, in order; none if there are fewer."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, width):
        out *= _ROLL
        out += hashes[k : k + n]
    return mix(out, width)


def shingle_hashes(words: list[bytes], width: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of all ``width``-word shingles; a shorter text is one shingle, an empty one has none."""
    return window_hashes(word_hashes(words), min(width, len(words)) or 1)


def bound_batches(spark: SparkSession, rows: int = 500, size: int = 16 << 20) -> None:
    """Let Python tasks of this session take at most ``rows`` rows and about ``size`` bytes at a time.

    Texts are long, so Spark's usual 10,000 rows take much memory in each task.
    """
    for name, most in (("maxRecordsPerBatch", rows), ("maxBytesPerBatch", size)):
        name = f"spark.sql.execution.arrow.{name}"
        if not 0 < int(spark.conf.get(name).rstrip("bB")) <= most:
            spark.conf.set(name, most)
