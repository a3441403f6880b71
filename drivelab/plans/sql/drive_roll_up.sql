-- Qualifying plays collapsed into drives, before classification and null removal.
SELECT game_id, drive, drive_start_quarter, starting_position, drive_first_downs, drive_ended_with_score,
  CAST(coalesce(sum(after_interception), 0) AS BIGINT) AS drive_after_interception,
  CAST(coalesce(sum(after_fumble_lost), 0) AS BIGINT) AS drive_after_fumble_lost,
  CAST(coalesce(sum(after_fourth_down_failed), 0) AS BIGINT) AS drive_after_fourth_down_failed,
  CAST(coalesce(sum(after_safety), 0) AS BIGINT) AS drive_after_safety,
  CAST(coalesce(sum(after_blocked_kick), 0) AS BIGINT) AS drive_after_blocked_kick,
  first(yards_gained ORDER BY season NULLS FIRST, play_seq NULLS FIRST, play_key NULLS FIRST) AS first_play_yards_gained,
  first(touchdown ORDER BY season NULLS FIRST, play_seq NULLS FIRST, play_key NULLS FIRST) AS first_play_touchdown,
  first(safety ORDER BY season NULLS FIRST, play_seq NULLS FIRST, play_key NULLS FIRST) AS first_play_safety,
  first(interception ORDER BY season NULLS FIRST, play_seq NULLS FIRST, play_key NULLS FIRST) AS first_play_interception,
  first(fumble_lost ORDER BY season NULLS FIRST, play_seq NULLS FIRST, play_key NULLS FIRST) AS first_play_fumble_lost,
  CAST(coalesce(sum((touchdown = 1 AND (interception = 1 OR fumble_lost = 1) IS TRUE)::INTEGER), 0) AS BIGINT)
    AS defensive_touchdown_on_drive,
  CAST(coalesce(sum(safety), 0) AS BIGINT) AS safety_on_drive,
  CAST(count(*) FILTER (WHERE field_goal_result = 'made') AS BIGINT) AS made_field_goal_on_drive,
  CAST(CASE WHEN coalesce(sum(touchdown), 0) = 1
    AND coalesce(sum((touchdown = 1 AND (interception = 1 OR fumble_lost = 1) IS TRUE)::INTEGER), 0) = 0
    THEN 1 ELSE 0 END AS INTEGER) AS touchdown_on_drive
FROM _flagged_plays
GROUP BY game_id, drive, drive_start_quarter, starting_position, drive_first_downs, drive_ended_with_score
