"""Session helpers: where jobs keep durable intermediate and output data."""

from __future__ import annotations

import posixpath
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        base = spark.conf.get("spark.checkpoint.dir", None)
        if not base:
            if not sc.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a shared folder before running drivelab jobs")
            base = tempfile.mkdtemp(prefix="drivelab-")
        sc.setCheckpointDir(base)
        path = sc.getCheckpointDir()
    return path.rstrip("/")


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job outputs.

    This is the folder named by the session's ``spark.checkpoint.dir``.  Only
    a local-mode session without one gets a fresh private folder; a cluster
    session must name a shared folder so data survives lost executors.
    """
    # Spark checkpoints into a per-application sub-folder of the configured one.
    return posixpath.dirname(_checkpoint_dir(spark))


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable in this session."""
    _checkpoint_dir(spark)


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete what a query shuffled as soon as it has run, for queries made in this block.

    For jobs that save each step and go on from there: their shuffle files would otherwise pile up until the driver
    collects its garbage.  A query made here that runs a second time shuffles again.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def output_path(spark: SparkSession, *parts: str) -> str:
    """A fixed path under the work folder, so a rerun replaces its output."""
    return "/".join([work_dir(spark), "drivelab-out", *parts])


def scale_settings(input_bytes: int, partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Spark settings sized for jobs whose largest shuffle carries ``input_bytes``.

    For the drive table that is the pruned, filtered play rows (a fraction of
    the raw feed).  Shuffle partitions are sized so each holds about
    ``partition_bytes``; adaptive execution then coalesces small
    partitions, splits skewed ones (the feed's placeholder game holds about a
    tenth of all plays) and switches to broadcast joins only for sides it has
    measured under the broadcast threshold.
    """
    partitions = max(200, -(-int(input_bytes) // partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 2),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes // 2),
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
