-- Raw pro plays of 1999-2019 with stored doubles typed as integers, NaN as null.
SELECT play_key, season, game_id, play_seq,
  CAST(CASE WHEN NOT isnan(drive) THEN drive END AS INTEGER) AS drive, game_half,
  CAST(CASE WHEN NOT isnan(qtr) THEN qtr END AS INTEGER) AS qtr, posteam, defteam, play_type,
  CAST(CASE WHEN NOT isnan(down) THEN down END AS INTEGER) AS down,
  CAST(CASE WHEN NOT isnan(ydstogo) THEN ydstogo END AS INTEGER) AS ydstogo,
  CAST(CASE WHEN NOT isnan(yardline_100) THEN yardline_100 END AS INTEGER) AS yardline_100,
  CAST(CASE WHEN NOT isnan(score_differential) THEN score_differential END AS INTEGER) AS score_differential,
  CAST(CASE WHEN NOT isnan(yards_gained) THEN yards_gained END AS INTEGER) AS yards_gained,
  CAST(CASE WHEN NOT isnan(touchdown) THEN touchdown END AS INTEGER) AS touchdown,
  CAST(CASE WHEN NOT isnan(interception) THEN interception END AS INTEGER) AS interception,
  CAST(CASE WHEN NOT isnan(fumble_lost) THEN fumble_lost END AS INTEGER) AS fumble_lost,
  CAST(CASE WHEN NOT isnan(fourth_down_failed) THEN fourth_down_failed END AS INTEGER) AS fourth_down_failed,
  CAST(CASE WHEN NOT isnan(safety) THEN safety END AS INTEGER) AS safety,
  CAST(CASE WHEN NOT isnan(punt_blocked) THEN punt_blocked END AS INTEGER) AS punt_blocked,
  field_goal_result,
  CAST(CASE WHEN NOT isnan(drive_first_downs) THEN drive_first_downs END AS INTEGER) AS drive_first_downs,
  CAST(CASE WHEN NOT isnan(drive_ended_with_score) THEN drive_ended_with_score END AS INTEGER) AS drive_ended_with_score,
  td_team, CAST(CASE WHEN NOT isnan(special) THEN special END AS INTEGER) AS special, "desc", ingested_at
FROM pro_plays WHERE season BETWEEN 1999 AND 2019
