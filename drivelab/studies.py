"""Runnable jobs: each takes a SparkSession and the folder holding the feed tables.

The folder holds ``pro_plays.parquet``, ``pro_play_updates.parquet``,
``pro_games.parquet`` and ``college_plays.parquet`` (a file or a folder of
files each).  Every job returns a lazy DataFrame; jobs that publish tables
write them under the session's work folder (see ``drivelab.session``) with
overwrite semantics, so a rerun after a failure replaces its output.
"""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivelab.config import COLLEGE_EXCLUDED_PLAY_TYPES, StudyConfig
from drivelab.plans import analyses as A
from drivelab.plans import audits as AU
from drivelab.plans import corrections as C
from drivelab.plans import drives as D
from drivelab.plans import feed_repair as FR
from drivelab.plans import profiles as P
from drivelab.plans import situations as SI
from drivelab.plans import stats as ST
from drivelab.plans import turnovers as T
from drivelab.session import output_path
from drivelab.sources import plays as S
from drivelab.sources import schemas as SC
from drivelab.sources import versions as V
from drivelab.streaming import feeds as SF
from drivelab.streaming import refresh as RF


def _path(data_dir: str, table: str) -> str:
    return posixpath.join(data_dir, f"{table}.parquet")


def pro_plays(spark: SparkSession, data_dir: str, seasons=S.PRO_SEASONS) -> DataFrame:
    """Typed pro plays of the given seasons."""
    return S.read_pro_plays(spark, _path(data_dir, "pro_plays"), seasons)


def college_plays(spark: SparkSession, data_dir: str, seasons=S.COLLEGE_SEASONS) -> DataFrame:
    return S.read_college_plays(spark, _path(data_dir, "college_plays"), seasons)


def _out(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Output folder of a job for one source folder: reruns replace it, other sources never touch it."""
    tag = hashlib.sha1(posixpath.normpath(data_dir).encode()).hexdigest()[:12]
    return output_path(spark, tag, *parts)


def _drives(spark, data_dir, *extras: str, cfg: StudyConfig = StudyConfig()) -> DataFrame:
    return D.drive_table(pro_plays(spark, data_dir, cfg.seasons), cfg, D.drive_extras(*extras))


# --- ingestion -------------------------------------------------------------

def ingest_pro_plays(spark: SparkSession, data_dir: str, seasons=S.PRO_SEASONS, out: str | None = None) -> DataFrame:
    """Type the raw pro plays, write them partitioned by season, and read the table back."""
    out = out or _out(spark, data_dir, "typed_pro_plays")
    S.write_by_season(pro_plays(spark, data_dir, seasons), out)
    return S.read_by_season(spark, out, SC.TYPED_PRO_PLAYS)


def ingest_college_plays(spark: SparkSession, data_dir: str, seasons=S.COLLEGE_SEASONS,
                         out: str | None = None) -> DataFrame:
    """Type the raw college plays, write them partitioned by season, and read the table back."""
    out = out or _out(spark, data_dir, "typed_college_plays")
    S.write_by_season(college_plays(spark, data_dir, seasons), out)
    return S.read_by_season(spark, out, SC.TYPED_COLLEGE_PLAYS)


# --- main study ------------------------------------------------------------

def qualifying_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.qualifying_plays(pro_plays(spark, data_dir))


def big_play_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.big_play_triggers(pro_plays(spark, data_dir))


def drive_roll_up(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.drive_roll_up(pro_plays(spark, data_dir))


def drive_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.drive_table(pro_plays(spark, data_dir))


def drive_table_game_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.drive_table(pro_plays(spark, data_dir), StudyConfig(lag_scope="game"))


def single_season_drive_table(spark: SparkSession, data_dir: str, season: int = 2019) -> DataFrame:
    """The drive table of one season read on its own (nothing carries over from the season before)."""
    return D.drive_table(pro_plays(spark, data_dir, (season,)), StudyConfig(seasons=(season,)))


def first_play_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.first_play_distribution(_drives(spark, data_dir))


def first_play_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.first_play_by_position(_drives(spark, data_dir))


def first_series_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.first_series_success_rate(_drives(spark, data_dir))


def first_series_success_with_zeros(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.first_series_success_with_zeros(_drives(spark, data_dir))


def drive_result_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.drive_result_distribution(_drives(spark, data_dir))


def export_drive_table_tsv(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the drive table as tab-separated text with a header; return the table read back."""
    out = out or _out(spark, data_dir, "drive_table_tsv")
    S.write_tsv(drive_table(spark, data_dir), out)
    return S.read_tsv(spark, out, D.DRIVE_TABLE_SCHEMA)


def big_defense_drive_study(spark: SparkSession, data_dir: str, cfg: StudyConfig = StudyConfig(),
                            out: str | None = None) -> DataFrame:
    """The main study end to end.

    Builds the drive table once, writes it, and derives every published table
    from the written copy, so the play rows are read and shuffled once.
    Returns the drive-result shares.
    """
    out = out or _out(spark, data_dir, "big_defense_drive_study")
    return _publish_study(spark, D.drive_table(pro_plays(spark, data_dir, cfg.seasons), cfg), out)


def _publish_study(spark: SparkSession, drives: DataFrame, out: str) -> DataFrame:
    """Write a drive table and the tables derived from it under ``out``; return the drive-result shares."""
    drives_path = posixpath.join(out, "drive_table")
    drives.write.mode("overwrite").parquet(drives_path)
    drives = spark.read.schema(drives.schema).parquet(drives_path)
    tables = {
        "first_play_distribution": A.first_play_distribution(drives),
        "first_play_by_position": A.first_play_by_position(drives),
        "first_series_success_rate": A.first_series_success_rate(drives),
        "drive_result_distribution": A.drive_result_distribution(drives),
    }
    for name, df in tables.items():
        df.coalesce(1).write.mode("overwrite").parquet(posixpath.join(out, name))
    return spark.read.parquet(posixpath.join(out, "drive_result_distribution"))


def possession_checked_drive_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The drive table with big plays credited only to the team whose defense made them."""
    return D.drive_table(pro_plays(spark, data_dir), StudyConfig(own_defense=True))


COLLEGE_STUDY = StudyConfig(seasons=S.COLLEGE_SEASONS, excluded_play_types=COLLEGE_EXCLUDED_PLAY_TYPES)


def _college_drives(spark: SparkSession, data_dir: str, cfg: StudyConfig) -> DataFrame:
    states = S.read_college_play_states(spark, _path(data_dir, "college_play_states"))
    drives = D.drive_table(D.college_study_plays(college_plays(spark, data_dir, cfg.seasons), states), cfg)
    return drives.withColumnRenamed("drive", "drive_id")


def college_drive_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main study's drive table for college plays."""
    return _college_drives(spark, data_dir, COLLEGE_STUDY)


def college_big_defense_study(spark: SparkSession, data_dir: str, cfg: StudyConfig = COLLEGE_STUDY,
                              out: str | None = None) -> DataFrame:
    """The main study end to end for college football; writes the same tables and returns the drive-result shares."""
    out = out or _out(spark, data_dir, "college_big_defense_study")
    return _publish_study(spark, _college_drives(spark, data_dir, cfg), out)


# --- situations and momentum -----------------------------------------------

def expected_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return SI.expected_points(pro_plays(spark, data_dir, None))


def drive_success_by_ball_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return SI.drive_success_by_ball_source(pro_plays(spark, data_dir))


def gain_by_play_number(spark: SparkSession, data_dir: str) -> DataFrame:
    return SI.gain_by_play_number(pro_plays(spark, data_dir))


def team_scoring_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return SI.team_scoring_streaks(pro_plays(spark, data_dir, None))


def big_play_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return SI.big_play_value(pro_plays(spark, data_dir, None))


def drives_since_big_play(spark: SparkSession, data_dir: str) -> DataFrame:
    return SI.drives_since_big_play(S.read_pro_plays(spark, _repaired_feed(spark, data_dir)[0]))


def game_won_after_big_play(spark: SparkSession, data_dir: str) -> DataFrame:
    return SI.game_won_after_big_play(S.read_pro_plays(spark, _repaired_feed(spark, data_dir)[0]))


def first_play_touchdown_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return SI.first_play_touchdown_gap(pro_plays(spark, data_dir))


# --- turnover studies ------------------------------------------------------

def pro_turnover_drive_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.pro_turnover_drive_table(pro_plays(spark, data_dir))


def turnover_touchdown_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.turnover_touchdown_rate(T.pro_turnover_drive_table(pro_plays(spark, data_dir)))


def turnover_touchdown_rate_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.turnover_touchdown_rate_by_season(pro_plays(spark, data_dir))


def college_turnover_drive_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.college_turnover_drive_table(college_plays(spark, data_dir))


def college_turnover_touchdown_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.college_turnover_touchdown_rate(T.college_turnover_drive_table(college_plays(spark, data_dir)))


def combined_league_turnover_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.combined_league_turnover_rates(
        T.pro_turnover_drive_table(pro_plays(spark, data_dir)),
        T.college_turnover_drive_table(college_plays(spark, data_dir)),
    )


def pro_turnover_study(spark: SparkSession, data_dir: str, seasons=tuple(range(2014, 2020)),
                       out: str | None = None) -> DataFrame:
    """The pro turnover study end to end: read the seasons, write and return the rate table."""
    out = out or _out(spark, data_dir, "pro_turnover_study")
    rates = T.turnover_touchdown_rate(T.pro_turnover_drive_table(pro_plays(spark, data_dir, seasons)))
    rates.coalesce(1).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def college_turnover_study(spark: SparkSession, data_dir: str, seasons=S.COLLEGE_SEASONS,
                           out: str | None = None) -> DataFrame:
    """The college turnover study end to end: read the seasons, write and return the rate table."""
    out = out or _out(spark, data_dir, "college_turnover_study")
    rates = T.college_turnover_touchdown_rate(T.college_turnover_drive_table(college_plays(spark, data_dir, seasons)))
    rates.coalesce(1).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def drive_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.drive_progress(pro_plays(spark, data_dir))


def mean_drive_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.mean_drive_progress(T.drive_progress(pro_plays(spark, data_dir)))


# --- cohort comparisons ----------------------------------------------------

def start_position_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.start_position_distribution(_drives(spark, data_dir))


def cohort_lift(spark: SparkSession, data_dir: str, outcomes=A.SCORING_RESULTS) -> DataFrame:
    return A.cohort_lift(_drives(spark, data_dir), A.scoring_hit(outcomes))


def first_play_touchdown_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.cohort_lift(_drives(spark, data_dir), F.col("first_play") == "touchdown")


def scoring_lift_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.cohort_lift(_drives(spark, data_dir), A.scoring_hit(), keys=["starting_position"])


def position_adjusted_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.position_adjusted_results(_drives(spark, data_dir))


def first_play_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.first_play_type_mix(_drives(spark, data_dir, "play_type"))


def drive_results_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.drive_results_by_position(_drives(spark, data_dir))


def drive_results_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.drive_results_by_season(_drives(spark, data_dir, "season"))


def trigger_type_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.trigger_type_outcomes(_drives(spark, data_dir))


def trigger_lift_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring lift per kind of big defensive play with a 95% interval, to rank the kinds."""
    return A.trigger_lift_intervals(_drives(spark, data_dir))


def bd_share_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.bd_share_by_season(_drives(spark, data_dir, "season"))


def game_drive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.game_drive_summary(_drives(spark, data_dir))


def cohort_change_by_lag_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drives whose cohort differs between a global and a per-game previous play.

    Both drive tables come from one plan over the same plays; they are joined
    on the six drive keys (null-safe), which are unique in each.
    """
    plays = pro_plays(spark, data_dir)
    g = D.drive_table(plays).select(*D.DRIVE_KEYS, F.col("BD_drive").alias("global_cohort"))
    s = D.drive_table(plays, StudyConfig(lag_scope="game")).select(
        *[F.col(k).alias(f"__{k}") for k in D.DRIVE_KEYS], F.col("BD_drive").alias("game_cohort"))
    cond = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in D.DRIVE_KEYS]
    return (
        g.join(s, cond, "inner")
        .where(F.col("global_cohort") != F.col("game_cohort"))
        .select(*D.DRIVE_KEYS, "global_cohort", "game_cohort")
    )


# --- profiles --------------------------------------------------------------

def drive_profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.numeric_profile(_drives(spark, data_dir))


def drive_profile_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.drive_profile_levels(_drives(spark, data_dir))


def drive_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return _drives(spark, data_dir, "plays", "yards").select(
        *D.DRIVE_KEYS, "plays", "yards", "BD_drive", "drive_result"
    )


def approx_drive_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.approx_quantiles(
        _drives(spark, data_dir, "plays"), "plays", ["BD_drive"], (0.1, 0.25, 0.5, 0.75, 0.9), "drives"
    )


def approx_distinct_games_per_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.approx_distinct_games_per_season(pro_plays(spark, data_dir, None))


def approx_yards_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    plays = pro_plays(spark, data_dir, None).where(
        F.col("play_type").isin("pass", "run") & F.col("yards_gained").isNotNull()
    )
    return P.approx_quantiles(plays, "yards_gained", ["season", "play_type"], (0.05, 0.25, 0.5, 0.75, 0.95),
                              "plays")


# --- corrections -----------------------------------------------------------

def play_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.read_play_updates(spark, _path(data_dir, "pro_play_updates"))


def raw_pro_plays(spark: SparkSession, data_dir: str, seasons=None) -> DataFrame:
    return S.read_raw_pro_plays(spark, _path(data_dir, "pro_plays"), seasons)


def games(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.read_games(spark, _path(data_dir, "pro_games"))


def latest_correction_per_play(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.latest_correction_per_play(play_updates(spark, data_dir))


def upsert_play_corrections(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Merge the corrections into the raw play table, write it, and read it back."""
    out = out or _out(spark, data_dir, "corrected_pro_plays")
    merged = C.apply_corrections(raw_pro_plays(spark, data_dir), play_updates(spark, data_dir))
    S.write_by_season(merged, out)
    return S.read_by_season(spark, out, SC.RAW_PRO_PLAYS)


def plays_as_of(spark: SparkSession, data_dir: str, moment: str = "2015-01-01 00:00:00") -> DataFrame:
    return C.as_of(raw_pro_plays(spark, data_dir), play_updates(spark, data_dir), moment)


def play_history(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write every version each play ever had with the time it was valid, and return that table."""
    out = out or _out(spark, data_dir, "play_history")
    C.play_history(raw_pro_plays(spark, data_dir), play_updates(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def correction_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.correction_conflicts(play_updates(spark, data_dir))


def corrected_drive_result_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    corrected = C.apply_corrections(raw_pro_plays(spark, data_dir), play_updates(spark, data_dir))
    plays = S.type_pro_plays(corrected.where(F.col("season").isin(list(S.PRO_SEASONS))))
    return A.drive_result_distribution(D.drive_table(plays))


# --- feed audits -----------------------------------------------------------

def play_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return AU.play_order_audit(raw_pro_plays(spark, data_dir))


def duplicate_play_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return AU.duplicate_play_rows(raw_pro_plays(spark, data_dir))


def drive_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return AU.drive_attribute_conflicts(pro_plays(spark, data_dir, None))


def college_drive_start_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return AU.college_drive_start_conflicts(college_plays(spark, data_dir, None))


def orphan_plays(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Split plays into a quarantine of orphans and a checked table; return the orphan counts.

    The split is written once and both tables are read from it, so the join
    with the schedule runs once.
    """
    out = out or _out(spark, data_dir, "orphan_check")
    marked_path = posixpath.join(out, "marked")
    AU.mark_orphans(raw_pro_plays(spark, data_dir), games(spark, data_dir)).write.mode("overwrite").parquet(marked_path)
    marked = spark.read.parquet(marked_path)
    quarantine = marked.where(F.col("orphan_reason").isNotNull()).drop("orphan_reason")
    checked = marked.where(F.col("orphan_reason").isNull()).drop("orphan_reason")
    quarantine.write.mode("overwrite").parquet(posixpath.join(out, "quarantine"))
    S.write_by_season(checked, posixpath.join(out, "checked_pro_plays"))
    return AU.orphan_summary(marked)


def schedule_play_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return AU.schedule_play_coverage(pro_plays(spark, data_dir, None), games(spark, data_dir))


def late_arriving_plays(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    return AU.late_arriving_plays(raw_pro_plays(spark, data_dir), games(spark, data_dir), days)


def numeric_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return AU.numeric_value_audit(raw_pro_plays(spark, data_dir))


def play_type_spelling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return AU.play_type_spelling_report(raw_pro_plays(spark, data_dir))


def validate_play_feed(spark: SparkSession, data_dir: str, max_bad_share: float = 0.5,
                       out: str | None = None) -> DataFrame:
    """Quarantine rows that break the order key or typing, write the rest, and count bad rows per rule.

    Raises ``ValueError`` when more than ``max_bad_share`` of the rows are bad,
    after writing both tables so the quarantine can be inspected.
    """
    out = out or _out(spark, data_dir, "validated")
    checked_path = posixpath.join(out, "checked")
    S.write_by_season(AU.validate_plays(raw_pro_plays(spark, data_dir)), checked_path)
    checked = S.read_by_season(spark, checked_path, SC.VALIDATED_PRO_PLAYS)
    bad = F.size("rules") > 0
    checked.where(bad).write.mode("overwrite").parquet(posixpath.join(out, "quarantine"))
    S.write_by_season(checked.where(~bad).drop("rules"), posixpath.join(out, "valid_pro_plays"), gathered=True)
    totals = checked.agg(F.count(F.lit(1)).alias("n"), F.count_if(bad).alias("bad")).first()
    if totals.n and totals.bad / totals.n > max_bad_share:
        raise ValueError(f"{totals.bad} of {totals.n} play rows failed validation (limit {max_bad_share:.0%})")
    return AU.rule_counts(checked)


# --- feed repair -----------------------------------------------------------

def _write_deduplicated(spark: SparkSession, plays: DataFrame, version: str) -> DataFrame:
    """Write the de-duplicated plays and the replaced keys into a version folder; return the plays."""
    replaced, table = posixpath.join(version, "superseded_plays"), posixpath.join(version, "plays")
    FR.superseded_plays(plays).write.parquet(replaced)
    S.write_by_season(FR.latest_deliveries(plays, spark.read.parquet(replaced)), table)
    return S.read_by_season(spark, table, SC.DEDUPLICATED_PRO_PLAYS)


def deduplicate_play_feed(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write each play once, as last delivered, with a table of replaced play keys; return the plays.

    Both tables are published together (see ``drivelab.sources.versions``).
    """
    version = V.next_version(spark, out or _out(spark, data_dir, "deduplicated_plays"))
    plays = _write_deduplicated(spark, raw_pro_plays(spark, data_dir), version)
    V.commit_version(spark, version)
    return plays


def resolve_unmatched_plays(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the play table with placeholder plays under their scheduled game; return what became of each such play."""
    out = out or _out(spark, data_dir, "resolved_pro_plays")
    plays = raw_pro_plays(spark, data_dir)
    resolved = FR.resolve_placeholder(plays, games(spark, data_dir))
    S.write_by_season(FR.refile(plays, resolved), out)
    return resolved.select("play_key", "season", "play_seq", "status", "matched_game_id").dropDuplicates(["play_key"])


def _repaired_feed(spark: SparkSession, data_dir: str, out: str | None = None) -> tuple[str, str]:
    """Publish the repaired plays and their drive table; return where they are."""
    version = V.next_version(spark, out or _out(spark, data_dir, "repaired_feed_study"))
    plays = _write_deduplicated(spark, raw_pro_plays(spark, data_dir), version).drop("deliveries")
    resolved_path = posixpath.join(version, "placeholder_plays")
    FR.resolve_placeholder(plays, games(spark, data_dir)).write.parquet(resolved_path)
    resolved = spark.read.parquet(resolved_path)
    resolved.where("status != 'matched'").write.parquet(posixpath.join(version, "unresolved_plays"))
    repaired, drives = posixpath.join(version, "repaired_plays"), posixpath.join(version, "drive_table")
    S.write_by_season(FR.refile(plays, resolved.where("status = 'matched'").hint("rebalance", "season")), repaired, gathered=True)
    D.drive_table(S.read_pro_plays(spark, repaired)).write.parquet(drives)
    V.commit_version(spark, version)
    return repaired, drives


def repaired_feed_study(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Drive-result shares from a play feed without repeated deliveries and without the placeholder game.

    Writes the de-duplicated plays, the repaired plays, the plays that no game could be found for and the drive table;
    all are published together.
    """
    return A.drive_result_distribution(spark.read.schema(D.DRIVE_TABLE_SCHEMA).parquet(_repaired_feed(spark, data_dir, out)[1]))


# --- statistics ------------------------------------------------------------

def fisher_exact_cohort_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.fisher_exact(spark, _drives(spark, data_dir), A.scoring_hit())


def permutation_test_cohort_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.permutation_test(spark, _drives(spark, data_dir), A.scoring_hit())


def bootstrap_lift_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.bootstrap_lift(spark, _drives(spark, data_dir), A.scoring_hit())


def drive_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.logistic_score_model(spark, _drives(spark, data_dir), A.scoring_hit())


def cohort_rate_ztest(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.two_proportion_ztest(_drives(spark, data_dir), A.scoring_hit())


def stratified_odds_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.mantel_haenszel_odds_ratio(_drives(spark, data_dir), A.scoring_hit())


# --- streaming -------------------------------------------------------------

def _stream_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    return _out(spark, data_dir, "streams", *parts)


def _landed(spark: SparkSession, data_dir: str, typed: bool) -> DataFrame:
    name = "typed_plays" if typed else "raw_plays"
    return SF.land_plays(spark, _path(data_dir, "pro_plays"), _stream_dir(spark, data_dir, name, "table"),
                         _stream_dir(spark, data_dir, name, "checkpoint"), typed=typed)


def _winners(spark: SparkSession, data_dir: str) -> DataFrame:
    return SF.merge_corrections(spark, _path(data_dir, "pro_play_updates"),
                                _stream_dir(spark, data_dir, "corrections", "state"),
                                _stream_dir(spark, data_dir, "corrections", "checkpoint"))


def streaming_play_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the pro play feed continuously as a typed table partitioned by season."""
    return _landed(spark, data_dir, typed=True)


def _batches(spark: SparkSession, data_dir: str, plays: str, corrections: str | None = None) -> dict[str, int]:
    """The last finished batch of the streams that a published table is made from."""
    streams = {"plays_batch": plays} | ({"corrections_batch": corrections} if corrections else {})
    return {key: SF.last_batch(spark, _stream_dir(spark, data_dir, name, "checkpoint")) for key, name in streams.items()}


def _is_new(batches: dict[str, int], record: dict) -> bool:
    return any(record.get(key) != number for key, number in batches.items())


def streaming_drive_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drive-result shares over every play landed so far by the streaming ingest.

    The drive table behind the shares is kept by the per-game refresh, so a
    run after new plays land rebuilds only the games they touch (and the
    games whose previous play moved with them) instead of every drive.  A run
    without new plays reads none.
    """
    plays = _landed(spark, data_dir, typed=True)
    state, batches = _stream_dir(spark, data_dir, "landed_drive_table_versions"), _batches(spark, data_dir, "typed_plays")
    if _is_new(batches, RF.published_record(spark, state)):
        RF.refresh_drive_table(spark, plays, state, record=_record(plays, batches))
    return A.drive_result_distribution(RF.published_drive_table(spark, state))


def _record(plays: DataFrame, batches: dict[str, int], winners: DataFrame | None = None) -> DataFrame:
    """One row: the latest play arrival and correction, and the last batch of each stream."""
    last = F.lit(None).cast("timestamp") if winners is None else winners.agg(F.max("updated_at")).scalar()
    return plays.agg(F.max("ingested_at").alias("last_arrival")).select(
        "last_arrival", last.alias("last_correction"), *[F.lit(n).alias(key) for key, n in batches.items()])


def streaming_corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep a play table with every correction received so far applied, latest correction winning.

    The table is published in versions by the batches it holds, so a run without new plays or corrections
    leaves it as it is, and a stopped run is repeated whole.
    """
    plays, winners = _landed(spark, data_dir, typed=False), _winners(spark, data_dir)
    state, batches = _stream_dir(spark, data_dir, "merged_plays"), _batches(spark, data_dir, "raw_plays", "corrections")
    if _is_new(batches, RF.published_record(spark, state)):
        version = V.next_version(spark, state)
        S.write_by_season(C.apply_corrections(plays, winners), posixpath.join(version, "plays"))
        _record(plays, batches, winners).write.parquet(posixpath.join(version, "record"))
        V.commit_version(spark, version)
    return S.read_by_season(spark, posixpath.join(V.latest_version(spark, state), "plays"), SC.RAW_PRO_PLAYS)


def daily_ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    arrivals = SF.daily_arrival_counts(spark, _path(data_dir, "pro_plays"),
                                       _stream_dir(spark, data_dir, "arrivals", "state"),
                                       _stream_dir(spark, data_dir, "arrivals", "checkpoint"))
    return SF.daily_ingest_counts(arrivals)


def refresh_drive_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the published drive table up to date with every play and correction received.

    New play files and corrections are taken from their feeds since the last
    committed run (the stream checkpoints record what was applied); without any, the
    published table is returned as it is.  Only the
    games whose corrected plays changed, and the games whose previous play
    moved with them, are rebuilt; each version is published by its commit
    marker, so readers never see a half-written table and a rerun after a
    stop leaves the same table.  The version records the latest play arrival
    and correction time applied.
    """
    plays, winners = _landed(spark, data_dir, typed=False), _winners(spark, data_dir)
    state, batches = _stream_dir(spark, data_dir, "drive_table_versions"), _batches(spark, data_dir, "raw_plays", "corrections")
    if _is_new(batches, RF.published_record(spark, state)):
        corrected = C.apply_corrections(plays, winners).where(F.col("season").isin(list(S.PRO_SEASONS)))
        RF.refresh_drive_table(spark, S.type_pro_plays(corrected), state, record=_record(plays, batches, winners))
    return RF.published_drive_table(spark, state)


def points_per_drive(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.points_per_drive(_drives(spark, data_dir))
