"""Joins that send a stored table to every task if it is small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a few numbers each: some 10 MB in a task at most.
BROADCAST_ROWS = 500_000


def sized(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``table`` with a broadcast hint if it has at most ``rows`` rows; a larger one is joined by a shuffle.

    The rows are counted, so give a checkpointed table of narrow rows.
    """
    return F.broadcast(table) if table.limit(rows + 1).count() <= rows else table
