"""Hand-worked plays for expected points, ball sources, streaks, play numbers and feed repair.

All plays and games below are made up for the tests.
"""

import datetime as dt

import pytest

from drivelab.config import COLLEGE_EXCLUDED_PLAY_TYPES, StudyConfig
from drivelab.operators.sequence import numbered_rows
from drivelab.plans import drives as D
from drivelab.plans import feed_repair as FR
from drivelab.plans import situations as SI
from drivelab.sources import versions
from drivelab.sources.schemas import RAW_PRO_GAMES, RAW_PRO_PLAYS
from test_drive_rules import DEFAULTS, plays


def test_next_score_at_any_distance_and_never_across_halves(spark):
    table = plays(spark, [
        dict(yardline_100=75.0),                                   # AAA: next is BBB's touchdown
        dict(td_team="BBB", touchdown=1.0, interception=1.0),      # its own next score, for the other team
        dict(posteam="BBB", defteam="AAA", play_type="pass"),      # AAA's field goal follows
        dict(play_type="field_goal", field_goal_result="made"),
        dict(safety=1.0, down=2.0),                                # two points for BBB
        dict(down=3.0),                                            # nobody scores again in this half
        dict(game_half="Half2", td_team="AAA", touchdown=1.0, down=4.0),
        dict(down=None), dict(posteam=None), dict(yardline_100=0.0),
    ])
    table = table.unionByName(table.where("play_seq = 6"))
    values = {r.play_seq: r.value for r in SI.next_scores(table).collect()}
    assert values == {1: -7, 2: -7, 3: -3, 4: 3, 5: -2, 6: 0, 7: 7, 8: 0, 9: 0, 10: 0}
    got = {(r.down, r.field_position): (r.plays, r.expected_points) for r in SI.expected_points(table).collect()}
    assert got == {(1, "71-80"): (3, pytest.approx(-17 / 3)), (2, "71-80"): (1, -2), (3, "71-80"): (1, 0), (4, "71-80"): (1, 7)}


def test_ball_source_looks_past_rows_that_are_no_plays(spark):
    table = plays(spark, [
        dict(drive=1.0), dict(drive=1.0, play_type="punt", special=1.0), dict(drive=1.0, play_type=None),
        dict(drive=2.0, play_type="no_play"), dict(drive=2.0, fumble_lost=1.0), dict(drive=3.0),
        dict(game_id="2010_02_B", drive=1.0),
    ])
    table = table.unionByName(table.where("play_seq = 6 OR play_seq = 4"))
    got = {(r.game_id, r.drive): r.ball_source for r in SI.drive_ball_sources(table).collect()}
    assert got == {("2010_01_A", 1): "other", ("2010_01_A", 2): "punt", ("2010_01_A", 3): "fumble", ("2010_02_B", 1): "other"}


@pytest.mark.parametrize("block", [1, 3, 1 << 16])
def test_numbers_run_on_from_block_to_block(spark, block):
    rows = [(g, y, s, s and s * 10) for g in "ab" for y in (2001, 2002) for s in (None, 1, 2, 2, 5, 9, 9, 9)]
    df = spark.createDataFrame(rows, "g string, season int, seq long, key long")
    got = numbered_rows(df, ["g"], order=["season"], seq="seq", ties=["key"], block=block).orderBy("g", "number").collect()
    assert [(r.season, r.seq, r.number) for r in got if r.g == "b"] == [
        (2001, None, 1), (2001, 1, 2), (2001, 2, 3), (2001, 5, 4), (2001, 9, 5),
        (2002, None, 6), (2002, 1, 7), (2002, 2, 8), (2002, 5, 9), (2002, 9, 10)]


def test_gain_by_play_number_counts_passes_and_runs(spark):
    table = plays(spark, [
        dict(interception=1.0), dict(drive=2.0, yards_gained=4.0), dict(drive=2.0, play_type="punt"),
        dict(drive=2.0, play_type="pass", yards_gained=12.0), dict(drive=2.0, play_type="pass", yards_gained=None),
    ])
    table = table.unionByName(table.where("play_seq = 2"))
    got = {(r.BD_drive, r.play_number): (r.plays, r.mean_gain, r.conversion_rate) for r in SI.gain_by_play_number(table).collect()}
    assert got == {("NBD_Drive", 1): (1, 2.0, 0.0), ("BD_Drive", 1): (1, 4.0, 0.0), ("BD_Drive", 2): (1, 12.0, 1.0),
                   ("BD_Drive", 3): (1, None, None)}


def test_streaks_follow_a_team_over_gaps_in_drive_numbers(spark):
    table = plays(spark, [
        dict(drive=1.0, drive_ended_with_score=1.0), dict(drive=2.0, posteam="BBB"), dict(drive=5.0),
        dict(drive=7.0, drive_ended_with_score=None), dict(drive=9.0, drive_ended_with_score=1.0), dict(drive=None),
        dict(game_id="2010_02_B", drive=1.0),
    ])
    got = [tuple(r) for r in SI.team_scoring_streaks(table).collect()]
    # AAA: 1 (scored), 5 (not), 9 (scored); the other drives are a first drive, another team's or of unknown end.
    assert got == [(2010, "AAA", 1, 1, 0.0, 1.0)]


def test_touchdown_gap_adds_up(spark):
    table = plays(spark, [
        dict(drive=1.0, interception=1.0), dict(drive=2.0, play_type="pass", desc="x Pass DEEP left", touchdown=1.0),
        dict(drive=3.0), dict(drive=4.0, play_type="pass", desc="pass short", touchdown=1.0),
        dict(drive=5.0, fumble_lost=1.0), dict(drive=6.0, play_type="pass", desc="pass short"),
    ])
    rows = {r.call: r for r in SI.first_play_touchdown_gap(table).collect()}
    assert set(rows) == {"deep pass", "other pass", "run"}
    assert (rows["deep pass"].bd_share, rows["deep pass"].bd_rate, rows["deep pass"].nbd_rate) == (0.5, 1.0, None)
    assert (rows["other pass"].nbd_share, rows["other pass"].nbd_rate, rows["other pass"].bd_rate) == (0.25, 1.0, 0.0)
    # One of two drives after a big play scores at once, one of four others does.
    assert sum(r.call_effect + r.success_effect for r in rows.values()) == pytest.approx(1 / 2 - 1 / 4)


def test_big_play_counts_only_for_the_defense_that_made_it(spark):
    table = plays(spark, [
        dict(drive=1.0, interception=1.0), dict(drive=2.0, posteam="BBB", defteam="AAA", safety=1.0),
        dict(drive=3.0, posteam="BBB", defteam="AAA"), dict(drive=4.0, fumble_lost=1.0, posteam=None), dict(drive=5.0, posteam=None),
    ])
    got = {r.drive: (r.drive_after_interception, r.drive_after_safety, r.BD_drive)
           for r in D.drive_table(table, StudyConfig(own_defense=True)).collect()}
    assert got[2] == (1, 0, "BD_Drive")      # BBB intercepted and has the ball
    assert got[3] == (0, 0, "NBD_Drive")     # BBB's own safety gives BBB no big play
    assert D.drive_table(table).where("drive = 3").first().BD_drive == "BD_Drive"
    assert got[5][2] == "NBD_Drive"          # nobody knows whose ball it is


def test_college_plays_without_a_state_are_left_out(spark):
    typed = plays(spark, [dict(drive=7e9 % 2**31, interception=1.0), dict(drive=2.0), dict(drive=2.0, play_type="Timeout"), dict(drive=3.0)])
    college = typed.selectExpr("play_key AS play_id", "season", "7L AS game_id", "play_seq", "40000000100L + drive AS drive_id",
                               "play_type", "yardline_100 AS drive_start_yards_to_goal", "yards_gained", "touchdown")
    states = typed.where("drive != 3").selectExpr(
        "play_key AS play_id", "game_half", "qtr", "score_differential", "interception", "fumble_lost", "fourth_down_failed", "safety",
        "punt_blocked", "field_goal_result", "drive_first_downs", "drive_ended_with_score")
    cfg = StudyConfig(excluded_play_types=COLLEGE_EXCLUDED_PLAY_TYPES)
    got = {r.drive: r.BD_drive for r in D.drive_table(D.college_study_plays(college, states), cfg).collect()}
    assert got[40000000102] == "BD_Drive" and 40000000103 not in got and len(got) == 2


def raw(spark, specs):
    rows = [tuple(dict(DEFAULTS, play_key=100 + i, play_seq=i, **spec)[f.name] for f in RAW_PRO_PLAYS) if "play_seq" not in spec
            else tuple({**DEFAULTS, "play_key": 100 + i, **spec}[f.name] for f in RAW_PRO_PLAYS) for i, spec in enumerate(specs)]
    return spark.createDataFrame(rows, RAW_PRO_PLAYS)


def test_latest_delivery_wins_and_a_second_run_changes_nothing(spark):
    day = lambda d: dt.datetime(2010, 9, d)
    table = raw(spark, [
        dict(play_seq=1, ingested_at=day(10), yards_gained=1.0), dict(play_seq=1, ingested_at=day(12), yards_gained=float("nan")),
        dict(play_seq=1, ingested_at=day(11)), dict(play_seq=2, ingested_at=day(10)), dict(play_seq=2, ingested_at=day(10)),
        dict(play_seq=3), dict(play_seq=1, game_id="UNK"),
    ])
    table = table.unionByName(table.where("play_key IN (100, 101, 105)"))
    replaced = FR.superseded_plays(table)
    assert {tuple(r) for r in replaced.collect()} == {(100, 101), (102, 101), (103, 104)}
    once = FR.latest_deliveries(table, replaced)
    assert {r.play_key: r.deliveries for r in once.collect()} == {101: 3, 104: 2, 105: 1, 106: 1}
    again = FR.latest_deliveries(once, FR.superseded_plays(once))
    rows = lambda df: sorted(map(repr, df.drop("deliveries").collect()))
    assert rows(again) == rows(once) and len(rows(again)) == 4
    assert {r.deliveries for r in again.collect()} == {1}


def test_few_repeated_plays_leave_the_others_in_place(spark, monkeypatch, capsys):
    table = raw(spark, [dict(play_seq=1), dict(play_seq=1), dict(play_seq=2), dict(play_seq=3, play_key=None)])
    table = table.unionByName(table.where("play_key = 102 OR play_key IS NULL"))
    rows = lambda df: sorted(map(repr, df.collect()))
    once = FR.latest_deliveries(table, FR.superseded_plays(table))
    once.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" not in plan and plan.count("Exchange hashpartitioning") == 1  # only for the copies
    assert {r.play_key: r.deliveries for r in once.collect()} == {101: 2, 102: 1, None: 1} and once.count() == 3
    monkeypatch.setattr(FR, "FEW_KEYS", 0)
    assert rows(FR.latest_deliveries(table, FR.superseded_plays(table))) == rows(once)


def test_placeholder_plays_find_their_game(spark):
    games = spark.createDataFrame([
        (i, 2010, 1, "REG", dt.date(2010, 9, d), None, home, away, "x", None) for i, d, home, away in [
            ("g1", 1, "AAA", "BBB"), ("g2", 8, "BBB", "AAA"), ("g3", 20, "AAA", "BBB"),
            ("g4", 5, "CCC", "DDD"), ("g5", 5, "DDD", "CCC"), ("g6", 9, "AAA", "BBB")]], RAW_PRO_GAMES)
    at = dict(game_id="UNK", ingested_at=dt.datetime(2010, 9, 8, 23, 59))
    table = raw(spark, [
        dict(**at), dict(**(at | {"ingested_at": dt.datetime(2010, 9, 7)})), dict(**(at | {"ingested_at": dt.datetime(2010, 8, 7)})),
        dict(posteam="DDD", defteam="CCC", **at), dict(posteam=None, **at), dict(season=2011, **at), dict(game_id="g6"),
        dict(posteam="AAA", defteam="AAA", **at),
    ])
    table = table.unionByName(table.where("play_key = 100"))
    resolved = FR.resolve_placeholder(table, games)
    assert sorted((r.play_key, r.status, r.matched_game_id) for r in resolved.collect()) == [
        (100, "matched", "g2"), (100, "matched", "g2"), (101, "matched", "g1"), (102, "no game", None),
        (103, "ambiguous", None), (104, "no game", None), (105, "no game", None), (107, "no game", None)]
    refiled = FR.refile(table, resolved)
    assert refiled.columns == table.columns
    assert {(r.play_key, r.game_id): r["count"] for r in refiled.groupBy("play_key", "game_id").count().collect()} == {
        (100, "g2"): 2, (101, "g1"): 1, (102, "UNK"): 1, (103, "UNK"): 1, (104, "UNK"): 1, (105, "UNK"): 1, (106, "g6"): 1,
        (107, "UNK"): 1}


def test_stopped_version_stays_unseen(spark, tmp_path):
    folder = str(tmp_path / "tables")
    first = versions.next_version(spark, folder)
    spark.range(1).write.parquet(f"{first}/a")
    assert versions.latest_version(spark, folder) is None
    versions.commit_version(spark, first)
    # A second run stops after its first table.
    spark.range(2).write.parquet(f"{versions.next_version(spark, folder)}/a")
    assert versions.latest_version(spark, folder) == first
    third = versions.next_version(spark, folder)
    versions.commit_version(spark, third)
    assert versions.latest_version(spark, folder) == third


def test_drives_are_counted_from_the_last_big_play(spark):
    table = plays(spark, [
        dict(drive=1.0), dict(drive=2.0, posteam="BBB", defteam="AAA", interception=1.0),  # AAA intercepts
        dict(drive=3.0, drive_ended_with_score=1.0), dict(drive=4.0, posteam="BBB", defteam="AAA"),
        dict(drive=5.0, score_differential=14.0), dict(drive=6.0, yardline_100=20.0),
        dict(drive=7.0, posteam="BBB", defteam="AAA", safety=1.0, touchdown=1.0), dict(drive=8.0),
    ])
    got = {(r.drives_since, r.starting_position): (r.drives, r.scoring_rate) for r in SI.drives_since_big_play(table).collect()}
    # AAA's drives 1 (before any), 3 and 8 (right after), 5 (not close, but counted) and 6; BBB never made a big play.
    assert got == {(0, "71-80"): (4, 0.0), (1, "71-80"): (2, 0.5), (3, "11-20"): (1, 0.0)}


def test_final_points_decide_who_won(spark):
    table = plays(spark, [
        dict(drive=1.0, interception=1.0), dict(drive=2.0, posteam="BBB", defteam="AAA"), dict(drive=3.0, score_differential=-3.0),
        dict(game_half="Half2", td_team="BBB"), dict(game_half="Half2", field_goal_result="made"),
        dict(game_id="2010_02_B", posteam="CCC", defteam="DDD"),
    ])
    got = {(r.BD_drive, r.score_differential): (r.drives, r.wins, r.ties) for r in SI.game_won_after_big_play(table).collect()}
    assert got == {("NBD_Drive", 0): (2, 0, 1), ("BD_Drive", 0): (1, 1, 0), ("NBD_Drive", -3): (1, 0, 0)}


def test_big_play_value_is_seen_from_the_defense(spark):
    table = plays(spark, [
        dict(interception=1.0), dict(posteam="BBB", defteam="AAA", yardline_100=30.0),
        dict(posteam="BBB", defteam="AAA", yardline_100=20.0, field_goal_result="made", play_type="field_goal"),
    ])
    r = SI.big_play_value(table).first()
    # BBB's defense gains the three points that BBB kicks later.
    assert (r.kind, r.plays, r.value_before, r.value_after, r.next_score) == ("interception", 1, 3.0, 3.0, 3.0)
