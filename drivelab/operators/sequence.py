"""The nearest row before or after each row of an ordered event log, at any scale.

The study compares each play with the play before it in file order, across
game and season boundaries; other jobs look for the next score, or for the
last play of some kind.  A window over the whole table would put every row into
one task, so the order is cut into segments of consecutive positions: one per
``(segment columns, floor(seq / block))``.  A game is one segment; a very long
sequence (one key holding a third of the data) is split into many.

1. An aggregation with partial sums in each task finds the last wanted row of
   each segment, its tail.  Only the tails (one narrow row per segment) are saved.
2. The tails are passed on to the segments that follow.  They are grouped by a coarse
   key that never decreases along the order (the leading segment columns and a
   prefix of the last one), so this takes windows over few rows at both levels:
   inside a group, and over the groups.
3. What reaches a segment from outside becomes its first row, and one window
   per segment gives every row its nearest one.

So the rows themselves are shuffled once and never written.  The tails are a
function of the data alone, so retried tasks rebuild them identically.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drivelab.session import ensure_checkpoint_dir

DEFAULT_BLOCK = 1 << 16
# Coarse grouping of segment tails: leading characters of a string key, or
# the value divided by this width for a numeric key.
DEFAULT_GROUP_CHARS = 7
DEFAULT_GROUP_WIDTH = 1 << 12


# Marks the row that brings a segment what reaches it from outside.
_EDGE = "__edge"


def previous_row(df: DataFrame, values: Sequence[str], *, out: str = "prev", **layout) -> DataFrame:
    """Add struct column ``out`` holding ``values`` of the row before, whatever it is (see ``nearest_row``)."""
    return nearest_row(df, values, out=out, **layout)


def nearest_row(
    df: DataFrame,
    values: Sequence[str],
    *,
    segment: Sequence[str],
    seq: str,
    ties: Sequence[str] = (),
    within: Sequence[str] = (),
    where: Column | None = None,
    following: bool = False,
    itself: bool = False,
    block: int = DEFAULT_BLOCK,
    out: str = "nearest",
    position: str | None = None,
    copy: str | None = None,
    tails: DataFrame | None = None,
    group_chars: int = DEFAULT_GROUP_CHARS,
    group_width: int = DEFAULT_GROUP_WIDTH,
) -> DataFrame:
    """Add struct column ``out`` holding ``values`` of the nearest earlier row that meets ``where``.

    The order is ``(*segment, seq, *ties)``, nulls first.  With ``within`` (a subset of
    ``segment``), each group of rows sharing those columns is its own
    sequence.  ``following`` looks at later rows instead of earlier ones, and ``itself`` counts the row
    itself as the nearest if it meets ``where``.  ``out`` is null where there is no such row; a null value in
    it stays null inside the struct.

    Rows tied on the whole order must be identical, which makes the result deterministic as a
    multiset.  ``position`` names an optional column that orders such tied
    copies consistently with ``out``: among copies, the one with the lower
    position is met first in the direction of the scan.  ``copy`` names an optional
    boolean column that is false on exactly one of them.

    A caller that has aggregated the rows anyway can give ``tails``: the segment columns, ``__blk`` (the
    position divided by ``block``, rounded down) and ``__tail``, the struct of the segment's last wanted row.
    """
    segment, ties, within = list(segment), list(ties), list(within)
    if not set(within) <= set(segment):
        raise ValueError("within must be a subset of segment")
    ensure_checkpoint_dir(df.sparkSession)
    seg_keys, hit = [*segment, "__blk"], "__hit"
    packed = F.struct(*[F.col(v) for v in values])
    rows = df.withColumn("__blk", F.floor(F.col(seq) / F.lit(block))).withColumn(
        hit, packed if where is None else F.when(where, packed))
    place = F.when(F.col(hit).isNotNull(), F.struct(seq, *ties))
    if tails is None:
        tails = rows.groupBy(*seg_keys).agg((F.min_by if following else F.max_by)(hit, place).alias("__tail")).checkpoint()
    coarse = _coarse_key(df, segment[-1], group_chars, group_width)
    carried = _carried_tails(tails, seg_keys, within, segment[:-1], coarse, following)

    edges = carried.where(F.col("__carry").isNotNull()).withColumnRenamed("__carry", hit).withColumn(_EDGE, F.lit(True))
    both = rows.withColumn(_EDGE, F.lit(False)).unionByName(edges, allowMissingColumns=True)
    w = Window.partitionBy(*seg_keys).orderBy(F.desc(_EDGE), *_along([seq, *ties], following))
    if where is None and not itself:
        both = both.withColumn(out, F.lag(hit).over(w))
    else:
        frame = w.rowsBetween(Window.unboundedPreceding, 0 if itself else -1)
        both = both.withColumn(out, F.last(hit, ignorenulls=True).over(frame))
    if position:
        both = both.withColumn(position, F.row_number().over(w))
    if copy:
        own = F.when(~F.col(_EDGE), F.struct(seq, *ties))
        both = both.withColumn(copy, F.lag(own).over(w).eqNullSafe(own))
    return both.where(~F.col(_EDGE)).drop(_EDGE, hit, "__blk")


def numbered_rows(df: DataFrame, group: Sequence[str], *, order: Sequence[str], seq: str, ties: Sequence[str] = (),
                  block: int = DEFAULT_BLOCK, out: str = "number") -> DataFrame:
    """The rows with their place, from 1, in their group by ``(*order, seq, *ties)``; of tied rows only one stays.

    A group may hold a large share of all rows: it is numbered in blocks of positions, each of which starts from the
    number of different rows in the blocks before it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keys, own = [*group, *order, "__blk"], [seq, *ties]
    rows = df.withColumn("__blk", F.floor(F.col(seq) / F.lit(block)))
    sizes = rows.select(*keys, *own).distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")).checkpoint()
    before = Window.partitionBy(*group).orderBy(*_along([*order, "__blk"], False)).rowsBetween(Window.unboundedPreceding, -1)
    edges = sizes.select(*keys, F.sum("__n").over(before).alias("__start"), F.lit(True).alias(_EDGE)).where("__start > 0")
    both = rows.withColumn(_EDGE, F.lit(False)).unionByName(edges, allowMissingColumns=True)
    w = Window.partitionBy(*keys).orderBy(F.desc(_EDGE), *_along(own, False))
    place = F.when(~F.col(_EDGE), F.struct(*own))
    fresh = (~F.col(_EDGE) & ~F.lag(place).over(w).eqNullSafe(place)).cast("long")
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (both.withColumn("__fresh", fresh)
            .withColumn(out, F.sum(F.col("__fresh") + F.coalesce("__start", F.lit(0))).over(so_far))
            .where("__fresh = 1").drop("__fresh", "__start", "__blk", _EDGE))


def _along(columns: Sequence[str], following: bool) -> list[Column]:
    """Sort keys that meet the rows in the direction of the scan."""
    return [F.desc_nulls_last(c) if following else F.asc_nulls_first(c) for c in columns]


def _coarse_key(df: DataFrame, col: str, chars: int, width: int) -> Column:
    """A key that never decreases along ``col``'s order: a prefix of its value."""
    dtype = df.schema[col].dataType.typeName()
    if dtype == "string":
        return F.substring(F.col(col), 1, chars)
    if dtype in ("byte", "short", "integer", "long"):
        return F.floor(F.col(col) / F.lit(width))
    return F.lit(0)


def _carried_tails(tails: DataFrame, order: list[str], within: list[str], lead: list[str], coarse: Column,
                   following: bool) -> DataFrame:
    """For each segment, the last tail that isn't null among the segments met before it (null if there is none)."""
    def met_before(value: str, partition: list, keys: list[str]) -> Column:
        w = Window.partitionBy(*partition).orderBy(*_along(keys, following))
        return F.last(value, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))

    def last_met(value: str, keys: list[str]) -> Column:
        return (F.min_by if following else F.max_by)(value, F.when(F.col(value).isNotNull(), F.struct(*keys)))

    if within:
        # Each group is scanned on its own; a group has one row per block of
        # its sequence, which stays small even for the largest key.
        return tails.select(*order, met_before("__tail", within, order).alias("__carry"))
    t = tails.withColumn("__grp", coarse)
    # One row per group, in one task: a few for each week of a season, or one for thousands of numbered games.
    group_last = t.groupBy(*lead, "__grp").agg(last_met("__tail", order).alias("__glast"))
    groups = group_last.select(*lead, "__grp", met_before("__glast", [F.lit(0)], [*lead, "__grp"]).alias("__gp"))
    inside = t.select(*order, "__grp", met_before("__tail", [*lead, "__grp"], order).alias("__p"))
    return _left_join(inside, groups, [*lead, "__grp"]).select(
        *order, F.coalesce("__p", "__gp").alias("__carry"))


def _left_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """A left join in which null keys meet null keys."""
    right = right.withColumnsRenamed({k: f"__r_{k}" for k in keys})
    on = [F.col(k).eqNullSafe(F.col(f"__r_{k}")) for k in keys]
    return left.join(right, on, "left").drop(*(f"__r_{k}" for k in keys))


def packed_order(lead: str, seq: str, position: str, block: int = DEFAULT_BLOCK,
                 lead_base: int = 1800) -> Column:
    """One long ordering the rows of one sequence key like ``(lead, seq, ties)``.

    ``position`` must be the column ``previous_row`` wrote for the same
    ``block``: the row's rank inside its segment.  Rows sharing the last
    segment column (one game) then order by (lead, block, position), packed
    as 15 + 24 + 24 bits.  A long ordering lets ``min_by``/``max_by`` run as
    hash aggregates, where a struct ordering forces sort-based aggregation.
    Values outside those widths stop the job instead of mis-ordering.
    """
    lead_c = F.col(lead).cast("long") - F.lit(lead_base)
    # Blocks are offset so negative positions fit; a null position (its own
    # segment, sorted first) gets block 0.
    blk = F.coalesce(F.floor(F.col(seq) / F.lit(block)).cast("long") + F.lit((1 << 23) + 1), F.lit(0))
    pos = F.col(position).cast("long")
    fits = (lead_c >= 0) & (lead_c < (1 << 15)) & (blk >= 0) & (blk < (1 << 24)) & (pos < (1 << 24))
    packed = F.shiftleft(lead_c, 48) + F.shiftleft(blk, 24) + pos
    return F.when(fits, packed).otherwise(
        F.raise_error(F.lit("order key out of range for packed ordering"))
    )


def packed_key_order(lead: str, seq: str, key: str, lead_base: int = 1800) -> Column:
    """One decimal(38,0) ordering rows like ``(lead, seq, key)``, nulls first.

    ``lead`` takes 15 bits, ``seq`` 41 and the long ``key`` 65 (121 of the
    126 bits a decimal(38,0) holds); each part is 0 when null and 1 + its
    offset value otherwise, so nulls sort first as in a struct ordering.  A
    decimal ordering lets ``min_by``/``max_by`` over fixed-width values run
    as hash aggregates, where a struct forces sort-based aggregation.  Values
    outside those widths stop the job instead of mis-ordering.
    """
    lead_c = F.col(lead).cast("long") - F.lit(lead_base - 1)
    seq_c = F.col(seq).cast("long")
    seq_ok = (seq_c >= -(1 << 40)) & (seq_c < (1 << 40) - 1)
    fits = (F.col(lead).isNull() | ((lead_c >= 1) & (lead_c < (1 << 15)))) & (seq_c.isNull() | seq_ok)
    lead_p = F.coalesce(lead_c, F.lit(0)).cast("decimal(5,0)")
    seq_p = F.coalesce(seq_c + F.lit((1 << 40) + 1), F.lit(0)).cast("decimal(13,0)")
    key_p = F.coalesce(F.col(key).cast("decimal(20,0)") + F.lit(Decimal((1 << 63) + 1)),
                       F.lit(Decimal(0)).cast("decimal(21,0)"))
    packed = (lead_p * F.lit(Decimal(1 << 106)) + seq_p * F.lit(Decimal(1 << 65)) + key_p).cast("decimal(38,0)")
    return F.when(fits, packed).otherwise(
        F.raise_error(F.lit("order key out of range for packed ordering"))
    )


def prev_or(prev: str, field: str, default) -> Column:
    """Field of a previous-row struct; ``default`` only where there is no previous row."""
    p = F.col(prev)
    if default is None:
        return p[field]
    return F.when(p.isNull(), F.lit(default)).otherwise(p[field])
