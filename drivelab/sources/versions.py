"""Tables published in versions: all tables of a version appear together.

A run writes its tables into a new ``v=N`` folder and publishes it last, by a
marker.  Readers take the latest folder that has one, so they never see some
tables of one run beside others of another, and a rerun after a stop replaces
everything the stopped run would have published.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import SparkSession


def latest_version(spark: SparkSession, folder: str, before: int | None = None) -> str | None:
    """Path of the highest committed ``v=N`` sub-folder of ``folder`` (one with a _SUCCESS marker).

    ``before`` leaves out versions from that number on, so a batch that is
    repeated after a stop doesn't read what it is about to write again.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return None
    done = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("v=") and (before is None or int(name[2:]) < before) and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            done.append(name)
    return posixpath.join(folder, max(done)) if done else None


def next_version(spark: SparkSession, folder: str) -> str:
    """A fresh ``v=N`` path above every existing one, committed or not."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    taken = [-1]
    if fs.exists(path):
        taken += [int(st.getPath().getName()[2:]) for st in fs.listStatus(path)
                  if st.getPath().getName().startswith("v=")]
    return posixpath.join(folder, f"v={max(taken) + 1:012d}")


def commit_version(spark: SparkSession, folder: str) -> None:
    """Write the marker that publishes a version folder (readers ignore folders without it)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(path, True).close()
