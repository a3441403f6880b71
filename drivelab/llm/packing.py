"""Packing tokenised documents into sequences of a fixed length.

Only lengths decide how documents pack, and there are at most ``capacity``
of them.  Spark counts the documents of each length, the driver packs those
counts (never documents), and each document finds its place from its length
and its rank among the documents of that length.  So the plan is one for the
whole table, and its size doesn't depend on the number of documents.

Method: documents over a third of the capacity can stand at most two to a
sequence besides smaller ones, so they are matched in pairs first, each with
the largest partner that fits.  Smaller documents then go, longest first,
into the tightest gap that holds them.
"""

from __future__ import annotations

import bisect
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

CAPACITY = 4096
END_ID = 1
_MAX_CACHED = 400_000


class WordEncoder:
    """Token ids of texts, for a tokenizer that ignores ASCII case and never joins characters across white space.

    Most words repeat, so distinct words are encoded once and remembered.  When there are too many, those go that
    haven't come up for a while, so frequent words stay.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # control tokens spelled out in a text stay ordinary text
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def encode(self, text: str | None, end_id: int) -> np.ndarray:
        """Ids of the whole text as unsigned 32-bit integers, and ``end_id`` after them."""
        words = (text or "").encode("utf-8", "replace").lower().split()
        if new := {w for w in words if w not in self.known}:
            if len(self.known) > _MAX_CACHED // 2:
                self.known, self.older = {}, self.known
                new = set(words)
            again = new & self.older.keys()
            self.known.update((w, self.older[w]) for w in again)
            if new := new - again:
                self._learn(list(new))
        ids = b"".join([*map(self.known.__getitem__, words), np.array([end_id], "<u4").tobytes()])
        return np.frombuffer(ids, "<u4")

    def _learn(self, words: list[bytes]) -> None:
        """Encode distinct words in one call and tell their ids apart by the place in the joined text."""
        plain = [w.decode() for w in words]
        starts = np.cumsum([0, *(len(w) + 1 for w in plain)])
        found = self.tokenizer.encode(" ".join(plain), add_special_tokens=False)
        ids = np.array(found.ids, "<u4").tobytes()
        places = np.array([a for a, _ in found.offsets], np.int64)
        cuts = (4 * np.searchsorted(places, starts)).tolist()
        self.known.update((w, ids[a:b]) for w, a, b in zip(words, cuts, cuts[1:], strict=False))


@lru_cache(maxsize=4)
def _encoder(path: str) -> WordEncoder:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core already
    return WordEncoder(path)


def tokenize(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
             capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """One row per piece of at most ``capacity`` tokens: id, piece, start, length, ids (little-endian 32-bit).

    A document's tokens are those of its whole text and ``end_id``; a null
    text counts as empty.  Only documents over ``capacity`` are cut.
    """
    schema = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, piece int, start long, length long, ids binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_path)
        for batch in batches:
            owner, piece, start, length, ids = [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                tokens = encoder.encode(text.as_py(), end_id)
                for k, at in enumerate(range(0, len(tokens), capacity)):
                    part = tokens[at : at + capacity]
                    owner.append(row)
                    piece.append(k)
                    start.append(at)
                    length.append(len(part))
                    ids.append(part.tobytes())
            yield pa.record_batch([batch.column(0).take(pa.array(owner, pa.int32())), pa.array(piece, pa.int32()),
                                   pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                                   pa.array(ids, pa.binary())], names=[id_col, "piece", "start", "length", "ids"])

    return docs.select(id_col, text_col).mapInArrow(cut, schema)


class _Bins:
    """Equal sequences under construction, kept as ranges of sequence numbers by free space."""

    def __init__(self):
        self.gaps: list[int] = []  # ascending
        self.ranges: dict[int, list[tuple[int, int]]] = {}  # gap -> [(first sequence, count)]

    def add(self, gap: int, first: int, count: int) -> None:
        if count and gap:
            if gap not in self.ranges:
                bisect.insort(self.gaps, gap)
                self.ranges[gap] = []
            self.ranges[gap].append((first, count))

    def take(self, size: int) -> tuple[int, int, int] | None:
        """The tightest range of gaps that hold ``size``: gap, first sequence, count."""
        at = bisect.bisect_left(self.gaps, size)
        if at == len(self.gaps):
            return None
        gap = self.gaps[at]
        first, count = self.ranges[gap].pop()
        if not self.ranges[gap]:
            del self.ranges[gap], self.gaps[at]
        return gap, first, count


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY) -> pd.DataFrame:
    """Places for ``counts`` (length -> documents) as runs of documents of one length.

    Document ``rank_from + i`` (i < items) of a length stands in sequence
    ``sequence + i // each`` at ``offset + (i % each) * length``.
    """
    left = {n: c for n, c in counts.items() if c and 0 < n <= capacity}
    used = dict.fromkeys(left, 0)
    runs: list[tuple[int, int, int, int, int, int]] = []
    bins, opened = _Bins(), 0

    def put(length: int, sequences: int, each: int, first: int, offset: int) -> None:
        items = sequences * each
        runs.append((length, used[length], items, each, first, offset))
        used[length] += items
        left[length] -= items

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        a = large[-1]
        # The largest partner beside it; of its own length if two fit.
        at = bisect.bisect_right(large, capacity - a) - 1
        while at >= 0 and left[large[at]] == 0:
            del large[at]
            at -= 1
        b = large[at] if at >= 0 else 0
        if b == a and left[a] == 1:
            b = large[at - 1] if at > 0 else 0
        pairs = left[a] if not b else left[a] // 2 if b == a else min(left[a], left[b])
        if b == a:
            put(a, pairs, 2, opened, 0)
        else:
            put(a, pairs, 1, opened, 0)
            if b:
                put(b, pairs, 1, opened, a)
        bins.add(capacity - a - b, opened, pairs)
        opened += pairs
        large = [n for n in large if left[n]] if not left[a] or (b and not left[b]) else large
    for n in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[n]:
            gap, first, count = bins.take(n) or (capacity, opened, -(-left[n] // (capacity // n)))
            opened += count if first == opened else 0
            each = min(gap // n, left[n])
            filled = min(count, left[n] // each)
            put(n, filled, each, first, capacity - gap)
            bins.add(gap - each * n, first, filled)
            bins.add(gap, first + filled, count - filled)
    return pd.DataFrame(runs, columns=["length", "rank_from", "items", "each", "sequence", "offset"], dtype="int64")


def pack(pieces: DataFrame, order: list[str], capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (with a ``length`` column) with ``sequence_id`` and ``offset``, replacing such columns.

    Pieces of one length are interchangeable; ``order`` names columns that
    spread and order them.  ``pieces`` is read three times: give a stored
    table.  Lengths must be from 1 to ``capacity``.
    """
    spark = pieces.sparkSession
    keep = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    # A length may hold a large share of all rows, so it is ranked in slices: by hash, of about equal size.
    slices = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    sliced = pieces.select(*keep, F.pmod(F.xxhash64(*order), F.lit(slices)).alias("__slice"))
    sizes = sliced.groupBy("length", "__slice").count()
    before = F.sum("count").over(_window("length", "__slice").rowsBetween(-(2**31), -1))
    starts = sizes.select("length", "__slice", F.coalesce(before, F.lit(0)).alias("__before"))
    ranked = sliced.select("*", F.row_number().over(_window(["length", "__slice"], order)).alias("__n")).join(
        starts, ["length", "__slice"]).withColumn("__rank", F.col("__before") + F.col("__n") - 1)
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most capacity rows
    plan = plan_packing(counts, capacity)
    place = _placer(plan)
    return ranked.select(*keep, place("length", "__rank").alias("__place")).select(
        *keep, "__place.sequence_id", "__place.offset")


def _window(partition, order):
    return Window.partitionBy(partition).orderBy(order)


def _placer(plan: pd.DataFrame):
    runs = plan.sort_values(["length", "rank_from"]).to_numpy()

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        big = np.int64(1) << 48
        at = np.searchsorted(runs[:, 0] * big + runs[:, 1], length.to_numpy() * big + rank.to_numpy(), "right") - 1
        n, rank_from, _, each, sequence, offset = runs[at].T
        i = rank.to_numpy() - rank_from
        return pd.DataFrame({"sequence_id": sequence + i // each, "offset": offset + i % each * n})

    return place


def sequences(packed: DataFrame) -> DataFrame:
    """The packed token ids: one row per sequence with its length and its ids as an integer array.

    ``packed`` is what ``pack`` returns for rows with ``ids``.  A group holds
    at most one sequence of tokens.
    """
    @F.pandas_udf("array<int>")
    def integers(ids: pd.Series) -> pd.Series:
        return ids.map(lambda b: np.frombuffer(b, "<u4").astype("int32"))

    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda out, part: F.concat(out, part["ids"]))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), joined.alias("ids")).select(
        "sequence_id", "length", integers("ids").alias("ids"))
