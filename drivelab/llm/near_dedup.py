"""Near-duplicate documents, by HyperMinHash sketches and a check of the full sets.

A document is the set of its 5-word shingles (A-Z in lower case).  Documents
are linked if their sets share at least 75 of 100 shingles of their union;
linked documents, directly or through others, form a component.

1. Documents with equal sets form a class, and the smallest id stands for it.
2. The shingle hashes of a document are dealt into buckets.  Each bucket keeps
   the smallest hash as the count of its leading zeros and its next ten bits.
3. Runs of neighbouring registers (bands) are the keys under which documents
   meet.  Every document of a key is paired with the smallest one there.
   Documents of a key that this left in different components then meet by
   their rarest shingles, so no link is lost to the choice of partners.
4. Pairs whose estimated similarity, less accidental register collisions,
   rules a link out are dropped, and the others are checked on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType

from drivelab.llm.components import components
from drivelab.operators.joins import sized
from drivelab.llm.text import SHINGLE_WORDS, mix, shingle_hashes
from drivelab.session import ensure_checkpoint_dir

BUCKET_BITS = 8
MANTISSA_BITS = 10
BAND_ROWS = 6
SIMILARITY = 75  # of 100
# Expected accidental equalities among registers: this constant times buckets over 2 ** MANTISSA_BITS.
_COLLISIONS = 0.1699


def shingle_set(text: str | None) -> np.ndarray:
    """Distinct shingle hashes in ascending order; a text of fewer than five words is one shingle."""
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    return np.unique(shingle_hashes(words, SHINGLE_WORDS))


def registers(shingles: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of an ascending set of hashes; 0 marks an empty bucket."""
    out = np.zeros(1 << BUCKET_BITS, np.uint16)
    bucket = (shingles >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    first = np.flatnonzero(np.diff(bucket, prepend=-1))  # the smallest hash of each bucket
    least = shingles[first] << np.uint64(BUCKET_BITS)
    fraction, exponent = np.frexp(least.astype(np.float64))
    mantissa = ((fraction - 0.5) * 2 ** (MANTISSA_BITS + 1)).clip(0).astype(np.int64)
    out[bucket[first]] = np.maximum((64 - exponent) << MANTISSA_BITS | mantissa, 1)
    return out


@lru_cache(maxsize=1)
def _substitutes() -> np.ndarray:
    """For each bucket, itself and then all others in a scrambled order."""
    n = 1 << BUCKET_BITS
    rank = mix(np.arange(n * n, dtype=np.uint64)).reshape(n, n)
    np.fill_diagonal(rank, 0)
    return rank.argsort(axis=1)


def bands(regs: np.ndarray) -> np.ndarray:
    """One key per band of registers; an empty bucket repeats the first full one in an order of its own.

    So the registers of a band are independent samples for short texts too.
    """
    if not regs.any():
        return np.empty(0, np.int64)
    order = _substitutes()
    filled = regs[order[np.arange(len(regs)), (regs != 0)[order].argmax(axis=1)]]
    rows = filled[: len(regs) // BAND_ROWS * BAND_ROWS].reshape(-1, BAND_ROWS)
    return np.array([xxhash.xxh3_64_intdigest(row.tobytes(), seed=i) for i, row in enumerate(rows)],
                    np.uint64).view(np.int64)


def possible_link(a: np.ndarray, b: np.ndarray) -> bool:
    """False if the registers show that two sets are less similar than ``SIMILARITY``, with a margin of 6 errors."""
    either = np.count_nonzero(a | b)
    same = np.count_nonzero((a == b) & (a != 0)) - _COLLISIONS * len(a) / 2**MANTISSA_BITS
    bound = SIMILARITY / 100
    return same / either >= bound - 6 * (bound * (1 - bound) / either) ** 0.5


def sketch(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id, n_shingles, set_key, registers)`` of every document; set_key is null for an empty set."""
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, n_shingles long, set_key binary, registers binary"

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, regs = [], [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py())
                sizes.append(len(shingles))
                keys.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                regs.append(registers(shingles).tobytes())
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                                   pa.array(regs, pa.binary())], names=["id", "n_shingles", "set_key", "registers"])

    return docs.select(id_col, text_col).mapInArrow(sketches, schema)


@F.pandas_udf(ArrayType(LongType()))
def _bands(regs: pd.Series) -> pd.Series:
    return regs.map(lambda r: bands(np.frombuffer(r, np.uint16)))


@F.pandas_udf(BooleanType())
def _possible(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([possible_link(np.frombuffer(x, np.uint16), np.frombuffer(y, np.uint16))
                      for x, y in zip(a, b, strict=True)], dtype=bool)


@lru_cache(maxsize=32)
def _recent_set(text: str) -> np.ndarray:
    """Sets of documents that many pairs share."""
    return shingle_set(text)


@F.pandas_udf(BooleanType())
def _linked(a: pd.Series, b: pd.Series) -> pd.Series:
    out = []
    for x, y in zip(a, b, strict=True):
        left, right = shingle_set(x), _recent_set(y)
        common = len(np.intersect1d(left, right, assume_unique=True))
        out.append(100 * common >= SIMILARITY * (len(left) + len(right) - common))
    return pd.Series(out, dtype=bool)


def _confirmed(pairs: DataFrame, sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) that are links: first by their registers, then by their full sets."""
    regs = _of_pairs(sketches.select("id", "registers"), pairs)
    likely = (pairs.join(regs.alias("x"), F.col("a") == F.col("x.id")).join(regs.alias("y"), F.col("b") == F.col("y.id"))
              .where(_possible("x.registers", "y.registers")).select("a", "b")).checkpoint()
    texts = _of_pairs(texts, likely)
    return (likely.join(texts.alias("x"), F.col("a") == F.col("x.id")).select("a", "b", F.col("x.text").alias("other"))
            .join(texts.alias("y"), F.col("b") == F.col("y.id"))
            .where(_linked("other", "y.text")).select("a", "b")).checkpoint()


def _of_pairs(table: DataFrame, pairs: DataFrame) -> DataFrame:
    """Rows of ``table`` whose id stands in ``pairs``."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct().checkpoint()
    return table.join(sized(ids), "id", "left_semi")


def _meet_by_rare_shingles(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (a, b) of ``docs`` (id, component) of different components; holds every link between such.

    Sort the shingles of linked sets by how few documents have them: the first
    quarter of both must have a shingle in common.  Passages that many
    documents share come last in that order, so they bring few together.
    """
    @F.pandas_udf("array<long>")
    def shingles(text: pd.Series) -> pd.Series:
        return text.map(lambda t: shingle_set(t).view(np.int64))

    sets = texts.join(sized(docs), "id").select("id", "component", F.explode(shingles("text")).alias("shingle")).checkpoint()
    shared = sets.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1").checkpoint()
    ordered = sets.join(shared, "shingle", "left").groupBy("id", "component").agg(F.array_sort(F.collect_list(
        F.struct(F.coalesce("n", F.lit(1)).alias("n"), "shingle"))).alias("all"))
    first = F.size("all") - F.ceil(F.size("all") * F.lit(SIMILARITY) / 100) + 1
    rare = ordered.select("id", "component", F.size("all").alias("size"), F.posexplode(
        F.slice("all", F.lit(1), first.cast("int"))).alias("place", "item")).where("item.n > 1").select(
        "id", "component", (F.col("size") - F.col("place")).alias("rest"), "size",
        F.col("item.shingle").alias("shingle")).checkpoint()
    # From the first common shingle on, enough must be left of both sets.
    enough = f"least(x.rest, y.rest) * {100 + SIMILARITY} >= {SIMILARITY} * (x.size + y.size)"
    return rare.alias("x").join(rare.alias("y"), "shingle").where(f"x.component < y.component AND {enough}").select(
        F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct().checkpoint()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, n_shingles, component_id (smallest id of its component) and kept.

    ``kept`` marks the smallest id of each component.  Empty and null texts
    have no shingles and stand alone.  Rows without an id are never linked:
    their component is null and they are kept.  Ids should be unique; rows
    that repeat an id share its component.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sketches = sketch(docs, id_col, text_col).checkpoint()
    linkable = sketches.where("id is not null and set_key is not null")
    classes = linkable.groupBy("set_key").agg(F.min("id").alias("first")).checkpoint()
    members = sketches.select("id", "n_shingles", "set_key").join(classes, "set_key", "left").select(
        "id", "n_shingles", F.coalesce("first", "id").alias("first"))

    firsts = linkable.join(sized(classes.select(F.col("first").alias("id"))), "id", "left_semi").select(
        "id", "registers").checkpoint()
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    keyed = firsts.select("id", F.explode(_bands("registers")).alias("key"))
    hubs = keyed.groupBy("key").agg(F.min("id").alias("hub"), F.count("*").alias("n")).where("n > 1").select(
        "key", "hub").checkpoint()
    met = keyed.join(hubs, "key").select("key", "id", "hub").checkpoint()
    links = _confirmed(met.where("id <> hub").select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct()
                       .checkpoint(), firsts, texts)
    found = components(links)

    # Documents of one key that are still in different components meet each other.
    named = met.join(found.withColumnRenamed("node", "id"), "id", "left").select(
        "key", "id", F.coalesce("component", "id").alias("component"))
    mixed = named.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where(
        "low < high").select("key")
    apart = named.join(mixed.checkpoint(), "key").checkpoint()
    more = _confirmed(_meet_by_rare_shingles(apart.select("id", "component").distinct().checkpoint(), texts), firsts, texts)
    found = components(links.unionAll(more)) if not more.isEmpty() else found
    component = F.coalesce("component", "first")
    return members.join(sized(found).withColumnRenamed("node", "first"), "first", "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
