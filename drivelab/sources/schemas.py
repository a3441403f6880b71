"""Declared schemas of the raw feeds and of the typed play tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Numeric columns the pro feed stores as R-style doubles; typing makes them int.
PRO_INT_COLUMNS = (
    "drive", "qtr", "down", "ydstogo", "yardline_100", "score_differential", "yards_gained",
    "touchdown", "interception", "fumble_lost", "fourth_down_failed", "safety", "punt_blocked",
    "drive_first_downs", "drive_ended_with_score", "special",
)

_PRO_FIELDS = (
    ("play_key", T.LongType()), ("season", T.IntegerType()), ("game_id", T.StringType()),
    ("play_seq", T.LongType()), ("drive", T.DoubleType()), ("game_half", T.StringType()),
    ("qtr", T.DoubleType()), ("posteam", T.StringType()), ("defteam", T.StringType()),
    ("play_type", T.StringType()), ("down", T.DoubleType()), ("ydstogo", T.DoubleType()),
    ("yardline_100", T.DoubleType()), ("score_differential", T.DoubleType()),
    ("yards_gained", T.DoubleType()), ("touchdown", T.DoubleType()), ("interception", T.DoubleType()),
    ("fumble_lost", T.DoubleType()), ("fourth_down_failed", T.DoubleType()), ("safety", T.DoubleType()),
    ("punt_blocked", T.DoubleType()), ("field_goal_result", T.StringType()),
    ("drive_first_downs", T.DoubleType()), ("drive_ended_with_score", T.DoubleType()),
    ("td_team", T.StringType()), ("special", T.DoubleType()), ("desc", T.StringType()),
    ("ingested_at", T.TimestampType()),
)

RAW_PRO_PLAYS = T.StructType([T.StructField(n, t, True) for n, t in _PRO_FIELDS])
DEDUPLICATED_PRO_PLAYS = T.StructType([*RAW_PRO_PLAYS.fields, T.StructField("deliveries", T.LongType())])
VALIDATED_PRO_PLAYS = T.StructType([*RAW_PRO_PLAYS.fields, T.StructField("rules", T.ArrayType(T.StringType()))])
PRO_COLUMNS = tuple(n for n, _ in _PRO_FIELDS)

TYPED_PRO_PLAYS = T.StructType([
    T.StructField(n, T.IntegerType() if n in PRO_INT_COLUMNS else t, True) for n, t in _PRO_FIELDS
])

RAW_PRO_PLAY_UPDATES = T.StructType(
    [T.StructField("update_id", T.LongType()), T.StructField("play_key", T.LongType()),
     T.StructField("op", T.StringType()), T.StructField("updated_at", T.TimestampType())]
    + [T.StructField(n, t, True) for n, t in _PRO_FIELDS if n != "play_key"]
)

RAW_PRO_GAMES = T.StructType([
    T.StructField("game_id", T.StringType()), T.StructField("season", T.IntegerType()),
    T.StructField("week", T.IntegerType()), T.StructField("season_type", T.StringType()),
    T.StructField("game_date", T.DateType()), T.StructField("kickoff_at", T.TimestampType()),
    T.StructField("home_team", T.StringType()), T.StructField("away_team", T.StringType()),
    T.StructField("stadium", T.StringType()), T.StructField("roof", T.StringType()),
])

COLLEGE_INT_COLUMNS = ("yards_gained", "drive_start_yards_to_goal", "turnover", "touchdown")

_COLLEGE_FIELDS = (
    ("play_id", T.LongType()), ("season", T.IntegerType()), ("game_id", T.LongType()),
    ("play_seq", T.LongType()), ("drive_id", T.LongType()), ("drive_number", T.IntegerType()),
    ("offense_play", T.StringType()), ("defense_play", T.StringType()), ("play_type", T.StringType()),
    ("yards_gained", T.DoubleType()), ("drive_start_yards_to_goal", T.DoubleType()),
    ("turnover", T.DoubleType()), ("touchdown", T.DoubleType()), ("play_text", T.StringType()),
    ("wallclock", T.TimestampType()),
)

RAW_COLLEGE_PLAYS = T.StructType([T.StructField(n, t, True) for n, t in _COLLEGE_FIELDS])
COLLEGE_COLUMNS = tuple(n for n, _ in _COLLEGE_FIELDS)
TYPED_COLLEGE_PLAYS = T.StructType([
    T.StructField(n, T.IntegerType() if n in COLLEGE_INT_COLUMNS else t, True) for n, t in _COLLEGE_FIELDS
])

COLLEGE_STATE_INT_COLUMNS = ("qtr", "score_differential", "interception", "fumble_lost", "fourth_down_failed", "safety",
                             "punt_blocked", "drive_first_downs", "drive_ended_with_score")
COLLEGE_STATE_COLUMNS = ("play_id", "game_half", *COLLEGE_STATE_INT_COLUMNS, "field_goal_result")
RAW_COLLEGE_PLAY_STATES = T.StructType([
    T.StructField(n, T.DoubleType() if n in COLLEGE_STATE_INT_COLUMNS else T.LongType() if n == "play_id" else T.StringType())
    for n in COLLEGE_STATE_COLUMNS
])

# Total order of plays: row position in the season files, made explicit.
PRO_ORDER = ("season", "game_id", "play_seq", "play_key")
COLLEGE_ORDER = ("season", "game_id", "play_seq", "play_id")
