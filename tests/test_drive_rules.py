"""Hand-built plays for the drive table's rules: filters, previous-play flags, roll-up and classes.

The plays below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import Row

from drivelab.config import StudyConfig
from drivelab.plans import drives as D
from drivelab.sources import plays as S
from drivelab.sources.schemas import RAW_PRO_PLAYS

DEFAULTS = dict(
    play_key=None, season=2010, game_id="2010_01_A", play_seq=None, drive=1.0, game_half="Half1", qtr=1.0,
    posteam="AAA", defteam="BBB", play_type="run", down=1.0, ydstogo=10.0, yardline_100=75.0,
    score_differential=0.0, yards_gained=2.0, touchdown=0.0, interception=0.0, fumble_lost=0.0,
    fourth_down_failed=0.0, safety=0.0, punt_blocked=0.0, field_goal_result=None, drive_first_downs=1.0,
    drive_ended_with_score=0.0, td_team=None, special=0.0, desc="x", ingested_at=dt.datetime(2010, 9, 10),
)


def plays(spark, specs):
    rows = []
    for i, spec in enumerate(specs):
        r = dict(DEFAULTS, play_key=1000 + i, play_seq=i + 1)
        r.update(spec)
        rows.append(tuple(r[f.name] for f in RAW_PRO_PLAYS.fields))
    return S.type_pro_plays(spark.createDataFrame(rows, RAW_PRO_PLAYS))


def table(spark, specs, cfg=StudyConfig()):
    return {(r.game_id, r.drive): r for r in D.drive_table(plays(spark, specs), cfg).collect()}


def test_interception_flags_next_drive(spark):
    t = table(spark, [
        dict(drive=1.0, interception=1.0),
        dict(drive=2.0, yardline_100=35.0, yards_gained=12.0),
    ])
    assert t[("2010_01_A", 2)].BD_drive == "BD_Drive"
    assert t[("2010_01_A", 2)].drive_after_interception == 1
    assert t[("2010_01_A", 2)].starting_position == "31-40"
    assert t[("2010_01_A", 2)].first_play == "10-29 yards gained"
    assert t[("2010_01_A", 1)].first_play == "turnover"


def test_touchdown_on_big_play_triggers_nothing(spark):
    t = table(spark, [dict(drive=1.0, interception=1.0, touchdown=1.0), dict(drive=2.0)])
    assert t[("2010_01_A", 2)].BD_drive == "NBD_Drive"


def test_two_triggers_are_not_one(spark):
    t = table(spark, [
        dict(drive=1.0, fumble_lost=1.0), dict(drive=2.0, fumble_lost=1.0), dict(drive=2.0),
    ])
    d2 = t[("2010_01_A", 2)]
    assert d2.drive_after_fumble_lost == 2
    assert d2.BD_drive == "NBD_Drive"


def test_filtered_rows_are_skipped_by_previous_play(spark):
    t = table(spark, [
        dict(drive=1.0, fourth_down_failed=1.0),
        dict(drive=2.0, play_type="kickoff"),
        dict(drive=2.0, score_differential=14.0),
        dict(drive=2.0, yards_gained=-3.0),
    ])
    d2 = t[("2010_01_A", 2)]
    assert d2.drive_after_fourth_down_failed == 1
    assert d2.first_play == "loss of yardage"


def test_start_kept_from_play_failing_score_filter(spark):
    t = table(spark, [
        dict(drive=3.0, yardline_100=5.0, score_differential=12.0),
        dict(drive=3.0, yardline_100=80.0, yards_gained=50.0),
    ])
    d = t[("2010_01_A", 3)]
    assert d.starting_position == "1-10"
    assert d.first_play == "50+ yards gained"


def test_second_quarter_start_is_dropped(spark):
    t = table(spark, [dict(drive=4.0, qtr=2.0), dict(drive=5.0, qtr=1.0)])
    assert ("2010_01_A", 4) not in t and ("2010_01_A", 5) in t


@pytest.mark.parametrize("y,label", [(-1, "loss of yardage"), (0, "0-3 yards gained"), (3, "0-3 yards gained"),
                                     (4, "4-6 yards gained"), (6, "4-6 yards gained"), (7, "7-9 yards gained"),
                                     (9, "7-9 yards gained"), (10, "10-29 yards gained"), (29, "10-29 yards gained"),
                                     (30, "30-49 yards gained"), (49, "30-49 yards gained"), (50, "50+ yards gained")])
def test_gain_classes(spark, y, label):
    t = table(spark, [dict(drive=1.0, yards_gained=float(y))])
    assert t[("2010_01_A", 1)].first_play == label


def test_null_first_gain_drops_drive(spark):
    t = table(spark, [dict(drive=1.0, yards_gained=float("nan")), dict(drive=1.0, yards_gained=5.0)])
    assert t == {}


def test_drive_results(spark):
    t = table(spark, [
        dict(drive=1.0, field_goal_result="made"),
        dict(drive=2.0, touchdown=1.0),
        dict(drive=3.0, interception=1.0, touchdown=1.0),
        dict(drive=4.0, safety=1.0),
        dict(drive=5.0, touchdown=1.0), dict(drive=5.0, touchdown=1.0),
    ])
    assert t[("2010_01_A", 1)].drive_result == "field goal"
    assert t[("2010_01_A", 2)].drive_result == "touchdown"
    assert t[("2010_01_A", 3)].drive_result == "defensive touchdown"
    assert t[("2010_01_A", 4)].drive_result == "safety"
    # Two touchdowns are not exactly one.
    assert t[("2010_01_A", 5)].drive_result == "no points"


def test_carry_across_games_only_in_global_scope(spark):
    specs = [
        dict(game_id="2010_01_A", drive=9.0, safety=1.0),
        dict(game_id="2010_01_B", drive=1.0, play_seq=1),
    ]
    assert table(spark, specs)[("2010_01_B", 1)].drive_after_safety == 1
    assert table(spark, specs, StudyConfig(lag_scope="game"))[("2010_01_B", 1)].drive_after_safety == 0


def test_blocked_kicks(spark):
    t = table(spark, [
        dict(drive=1.0, play_type="field_goal", field_goal_result="blocked"), dict(drive=2.0),
        dict(drive=3.0, play_type="punt", punt_blocked=1.0), dict(drive=4.0),
    ])
    assert t[("2010_01_A", 2)].drive_after_blocked_kick == 1
    assert t[("2010_01_A", 4)].drive_after_blocked_kick == 1


def test_no_play_spelling_kept(spark):
    q = D.qualifying_plays(plays(spark, [dict(play_type="no_play"), dict(play_type="no play")])).collect()
    assert len(q) == 1


def test_empty_input(spark):
    assert D.drive_table(plays(spark, [])).count() == 0
