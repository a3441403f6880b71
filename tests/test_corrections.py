"""Corrections feed semantics on hand-built rows (all made up for the tests)."""

import datetime as dt

from drivelab.plans import corrections as C
from drivelab.sources.schemas import RAW_PRO_PLAYS, RAW_PRO_PLAY_UPDATES

T0 = dt.datetime(2015, 1, 1)


def _play(key, seq, yards, ingested=T0):
    row = {f.name: None for f in RAW_PRO_PLAYS.fields}
    row.update(play_key=key, season=2014, game_id="2014_01_X", play_seq=seq, yards_gained=float(yards),
               ingested_at=ingested)
    return tuple(row[f.name] for f in RAW_PRO_PLAYS.fields)


def _update(uid, key, op, at, yards=None, seq=1):
    row = {f.name: None for f in RAW_PRO_PLAY_UPDATES.fields}
    row.update(update_id=uid, play_key=key, op=op, updated_at=at)
    if op == "upsert":
        row.update(season=2014, game_id="2014_01_X", play_seq=seq, yards_gained=float(yards), ingested_at=at)
    return tuple(row[f.name] for f in RAW_PRO_PLAY_UPDATES.fields)


def _frames(spark, plays, updates):
    return (spark.createDataFrame(plays, RAW_PRO_PLAYS), spark.createDataFrame(updates, RAW_PRO_PLAY_UPDATES))


def test_merge_rules(spark):
    plays = [_play(1, 1, 5), _play(1, 1, 5), _play(2, 2, 7), _play(3, 3, 9)]
    h = dt.timedelta(hours=1)
    updates = [
        _update(10, 1, "upsert", T0 + h, yards=6),           # replaces both copies of key 1
        _update(11, 2, "delete", T0 + h),                     # deletes key 2 ...
        _update(12, 2, "upsert", T0, yards=8),                # ... an older upsert loses
        _update(13, 4, "upsert", T0 + h, yards=1, seq=4),     # adds key 4
        _update(14, 5, "delete", T0 + h),                     # deletes a key never present
        _update(15, 5, "delete", T0 + 2 * h),                 # ... twice
        _update(16, 3, "upsert", T0 + h, yards=10),           # tie on time: greater update_id wins
        _update(17, 3, "upsert", T0 + h, yards=11),
    ]
    p, u = _frames(spark, plays, updates)
    got = sorted((r.play_key, r.yards_gained) for r in C.apply_corrections(p, u).collect())
    assert got == [(1, 6.0), (3, 11.0), (4, 1.0)]


def test_latest_and_conflicts(spark):
    h = dt.timedelta(hours=1)
    updates = [
        _update(20, 7, "upsert", T0 + h, yards=1), _update(21, 7, "upsert", T0 + h, yards=2),
        _update(22, 8, "upsert", T0 + h, yards=3), _update(23, 8, "upsert", T0 + h, yards=3),
        _update(24, 9, "upsert", T0, yards=3), _update(25, 9, "delete", T0 + h),
    ]
    p, u = _frames(spark, [], updates)
    latest = {r.play_key: r for r in C.latest_correction_per_play(u).collect()}
    assert latest[7].update_id == 21 and latest[7].tied and latest[7].corrections == 2
    assert latest[9].op == "delete" and not latest[9].tied
    conflicts = {r.play_key: r for r in C.correction_conflicts(u).collect()}
    # Key 8's tied corrections agree, so only key 7 is a conflict.
    assert set(conflicts) == {7}
    assert conflicts[7].tied_corrections == 2 and conflicts[7].winner == 21 and conflicts[7].ops == 1


def test_as_of(spark):
    h = dt.timedelta(hours=1)
    plays = [_play(1, 1, 5, ingested=T0), _play(2, 2, 7, ingested=T0 + 3 * h)]
    updates = [_update(30, 1, "upsert", T0 + h, yards=6), _update(31, 1, "delete", T0 + 5 * h)]
    p, u = _frames(spark, plays, updates)
    at = lambda t: sorted((r.play_key, r.yards_gained) for r in C.as_of(p, u, t).collect())
    assert at(T0 - h) == []
    assert at(T0) == [(1, 5.0)]
    assert at(T0 + 2 * h) == [(1, 6.0)]
    assert at(T0 + 4 * h) == [(1, 6.0), (2, 7.0)]
    assert at(T0 + 6 * h) == [(2, 7.0)]


def test_history_has_each_version_once(spark):
    import datetime as dt

    from drivelab.plans.corrections import play_history
    from drivelab.sources.schemas import RAW_PRO_PLAY_UPDATES, RAW_PRO_PLAYS

    # Made-up deliveries and corrections of four plays.
    day = lambda d: dt.datetime(2010, 9, d)
    delivered = [{"play_key": k, "ingested_at": day(d), "yards_gained": 0.0} for k, d in [(1, 5), (1, 5), (2, 5), (3, 5)]]
    fixes = [(1, 1, "upsert", 7, 1.0), (2, 1, "upsert", 7, 2.0), (3, 1, "delete", 9, None), (4, 1, "upsert", 11, 3.0),
             (5, 2, "upsert", 4, 4.0), (6, 4, "upsert", 6, 5.0), (7, 4, "delete", 8, None)]
    plays = spark.createDataFrame([tuple(r.get(f.name) for f in RAW_PRO_PLAYS) for r in delivered], RAW_PRO_PLAYS)
    updates = spark.createDataFrame([
        tuple(dict(update_id=u, play_key=k, op=op, updated_at=day(d), yards_gained=y).get(f.name) for f in RAW_PRO_PLAY_UPDATES)
        for u, k, op, d, y in fixes], RAW_PRO_PLAY_UPDATES)
    got = sorted((r.play_key, r.valid_from.day, r.valid_to and r.valid_to.day, r.update_id, r.yards_gained)
                 for r in play_history(plays, updates).collect())
    assert got == [(1, 5, 7, None, 0.0), (1, 7, 9, 2, 2.0), (1, 11, None, 4, 3.0), (2, 4, None, 5, 4.0), (3, 5, None, None, 0.0),
                   (4, 6, 8, 6, 5.0)]
