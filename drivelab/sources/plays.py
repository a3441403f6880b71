"""Reading the play feeds with declared schemas, and typing them.

The feeds store numbers as doubles (sometimes NaN).  Typing turns NaN into
null and whole-number doubles into ints; strings keep their exact bytes.
Season selection is a filter on the scan, so Spark prunes season partitions
or row groups instead of reading every file.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivelab.functions.columns import whole_number
from drivelab.sources import schemas as S

PRO_SEASONS = tuple(range(1999, 2020))
COLLEGE_SEASONS = tuple(range(2014, 2020))


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def _seasons(df: DataFrame, seasons: Iterable[int] | None) -> DataFrame:
    if seasons is None:
        return df
    return df.where(F.col("season").isin([int(s) for s in seasons]))


def read_raw_pro_plays(spark: SparkSession, path: str, seasons: Iterable[int] | None = None) -> DataFrame:
    """Raw pro plays as stored (doubles, NaN kept), optionally for some seasons."""
    return _seasons(_read(spark, path, S.RAW_PRO_PLAYS), seasons)


def type_pro_plays(raw: DataFrame) -> DataFrame:
    """Cast the stored doubles of raw pro plays to int, NaN becoming null."""
    return raw.select(*[
        whole_number(c).alias(c) if c in S.PRO_INT_COLUMNS else F.col(c) for c in S.PRO_COLUMNS
    ])


def read_pro_plays(spark: SparkSession, path: str, seasons: Iterable[int] | None = PRO_SEASONS) -> DataFrame:
    """Typed pro plays for the given seasons (all of 1999-2019 by default)."""
    return type_pro_plays(read_raw_pro_plays(spark, path, seasons))


def read_raw_college_plays(spark: SparkSession, path: str, seasons: Iterable[int] | None = None) -> DataFrame:
    return _seasons(_read(spark, path, S.RAW_COLLEGE_PLAYS), seasons)


def type_college_plays(raw: DataFrame) -> DataFrame:
    return raw.select(*[
        whole_number(c).alias(c) if c in S.COLLEGE_INT_COLUMNS else F.col(c) for c in S.COLLEGE_COLUMNS
    ])


def read_college_plays(spark: SparkSession, path: str, seasons: Iterable[int] | None = COLLEGE_SEASONS) -> DataFrame:
    """Typed college plays for the given seasons (2014-2019 by default)."""
    return type_college_plays(read_raw_college_plays(spark, path, seasons))


def read_college_play_states(spark: SparkSession, path: str) -> DataFrame:
    """Typed game state and events of college plays, one row per play at most."""
    return _read(spark, path, S.RAW_COLLEGE_PLAY_STATES).select(*[
        whole_number(c).alias(c) if c in S.COLLEGE_STATE_INT_COLUMNS else F.col(c) for c in S.COLLEGE_STATE_COLUMNS
    ])


def read_play_updates(spark: SparkSession, path: str) -> DataFrame:
    """The corrections feed for pro plays."""
    return _read(spark, path, S.RAW_PRO_PLAY_UPDATES)


def read_games(spark: SparkSession, path: str) -> DataFrame:
    """The pro schedule."""
    return _read(spark, path, S.RAW_PRO_GAMES)


def write_by_season(df: DataFrame, path: str, gathered: bool = False) -> None:
    """Write a play table partitioned by season.

    The whole table is replaced, so a rerun leaves one copy of each season, and
    a season without rows this time is gone.  The rows are gathered by season
    first, and a large season is split again by size, so a season has few files
    however many tasks made its rows.  Rows that come from files of one season each are ``gathered`` already.
    """
    ((df if gathered else df.hint("rebalance", "season")).write.mode("overwrite")
       .option("partitionOverwriteMode", "static")
       .partitionBy("season")
       .parquet(path))


def read_by_season(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a table written by ``write_by_season`` back in its declared column order."""
    df = spark.read.schema(schema).parquet(path)
    return df.select(*schema.fieldNames())


def read_season_files(spark: SparkSession, paths: Iterable[str], schema) -> DataFrame:
    """Read season files whose columns differ, appended by column name, in ``schema``'s order and types.

    One scan with schema merging covers every file: columns are matched by
    name whatever their order in a file, and a column absent from a file is
    null on its rows.  Repeated rows are kept.
    """
    df = spark.read.option("mergeSchema", "true").parquet(*list(paths))
    present = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields
    ])


def append_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """Append tables by column name; a column absent from one table is null there."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def write_tsv(df: DataFrame, path: str) -> None:
    """Tab-separated text with one header line, null as an empty field, strings verbatim.

    Replaces whatever was at ``path``.  Each task writes its own part file
    with the header, so a spreadsheet can open any part on its own.
    """
    (df.write.mode("overwrite")
       .option("sep", "\t").option("header", True)
       .option("nullValue", "").option("emptyValue", "")
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .option("quoteAll", False).option("escapeQuotes", False).option("quote", "\u0000")
       .csv(path))


def read_tsv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read files written by ``write_tsv`` with the given schema."""
    return (spark.read.schema(schema)
            .option("sep", "\t").option("header", True).option("quote", "\u0000")
            .csv(path))
