-- Raw college plays of 2014-2019 with flags and distances typed as integers, NaN as null.
SELECT play_id, season, game_id, play_seq, drive_id, drive_number, offense_play, defense_play, play_type,
  CAST(CASE WHEN NOT isnan(yards_gained) THEN yards_gained END AS INTEGER) AS yards_gained,
  CAST(CASE WHEN NOT isnan(drive_start_yards_to_goal) THEN drive_start_yards_to_goal END AS INTEGER) AS drive_start_yards_to_goal,
  CAST(CASE WHEN NOT isnan(turnover) THEN turnover END AS INTEGER) AS turnover,
  CAST(CASE WHEN NOT isnan(touchdown) THEN touchdown END AS INTEGER) AS touchdown,
  play_text, wallclock
FROM college_plays WHERE season BETWEEN 2014 AND 2019
