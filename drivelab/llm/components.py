"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivelab.operators.joins import sized
from drivelab.session import ensure_checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (columns a, b): the smallest node it is linked with.

    In every pass each node joins its smallest neighbour, and the links are
    rewritten between the nodes that are left, until none remains.  Nodes that
    hang on one hub are done after the first pass; chains shrink to a fraction.
    """
    ensure_checkpoint_dir(links.sparkSession)
    left = links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    names = None
    while names is None or not left.isEmpty():
        ends = left.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("a").alias("near")),
                                             F.struct(F.col("b").alias("node"), F.col("a").alias("near")))).alias("e"))
        joined = ends.groupBy("e.node").agg(F.min("e.near").alias("into")).checkpoint()
        into = sized(joined)
        # A node may have joined one that joined another in turn.
        joined = joined.alias("n").join(into.alias("m"), F.col("n.into") == F.col("m.node")).select(
            "n.node", F.col("m.into").alias("into")).checkpoint()
        into = sized(joined)
        names = joined.withColumnRenamed("into", "component") if names is None else names.join(
            into.withColumnRenamed("node", "component"), "component", "left").select(
            "node", F.coalesce("into", "component").alias("component")).checkpoint()
        left = left.join(into.select(F.col("node").alias("a"), F.col("into").alias("x")), "a").join(
            into.select(F.col("node").alias("b"), F.col("into").alias("y")), "b").where("x <> y").select(
            F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct().checkpoint()
    return names
