"""Incremental refresh of the drive table equals a full rebuild after every run."""

import os
import tempfile

from pyspark.sql import functions as F

from drivelab.plans import corrections as C
from drivelab.plans import drives as D
from drivelab.sources import plays as S
from drivelab.streaming.refresh import refresh_drive_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_refresh_matches_full_rebuild(spark, data_root):
    src = os.path.join(data_root, "odd")
    raw = S.read_raw_pro_plays(spark, os.path.join(src, "pro_plays.parquet"))
    updates = S.read_play_updates(spark, os.path.join(src, "pro_play_updates.parquet"))
    t = F.unix_micros(F.col("ingested_at"))
    cut = raw.agg(F.percentile(t, 0.5)).first()[0]
    ucut = updates.agg(F.percentile(F.unix_micros("updated_at"), 0.5)).first()[0]
    in_seasons = F.col("season").isin(list(S.PRO_SEASONS))
    states = [
        raw.where(t <= cut),                                                   # first half arrives
        raw,                                                                   # the rest, late rows included
        C.apply_corrections(raw, updates.where(F.unix_micros("updated_at") <= ucut)),
        C.apply_corrections(raw, updates),                                     # all corrections
        C.apply_corrections(raw, updates),                                     # a rerun with nothing new
        raw.where(~F.col("game_id").isin("UNK")),                              # games vanish
    ]
    state_dir = tempfile.mkdtemp(prefix="refresh-")
    for plays in states:
        typed = S.type_pro_plays(plays.where(in_seasons))
        got = refresh_drive_table(spark, typed, state_dir)
        assert _rows(got) == _rows(D.drive_table(typed))
