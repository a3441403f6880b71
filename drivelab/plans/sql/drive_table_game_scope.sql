-- The drive table with the previous play taken within each game only.
WITH rolled AS (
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
  coalesce(sum(touchdown), 0) AS td_sum,
  CAST(CASE WHEN coalesce(sum(touchdown), 0) = 1
    AND coalesce(sum((touchdown = 1 AND (interception = 1 OR fumble_lost = 1) IS TRUE)::INTEGER), 0) = 0
    THEN 1 ELSE 0 END AS INTEGER) AS touchdown_on_drive
FROM _flagged_plays_by_game
GROUP BY game_id, drive, drive_start_quarter, starting_position, drive_first_downs, drive_ended_with_score
),
classified AS (
  SELECT game_id, drive, drive_start_quarter, starting_position, drive_first_downs, drive_ended_with_score,
    drive_after_interception, drive_after_fumble_lost, drive_after_fourth_down_failed,
    drive_after_safety, drive_after_blocked_kick,
    first_play_yards_gained, first_play_touchdown, first_play_safety, first_play_interception, first_play_fumble_lost,
    defensive_touchdown_on_drive, safety_on_drive, made_field_goal_on_drive,
    CAST(CASE WHEN td_sum = 1 AND defensive_touchdown_on_drive = 0 THEN 1 ELSE 0 END AS INTEGER) AS touchdown_on_drive,
    CAST((drive_first_downs > 0 OR drive_ended_with_score > 0) AS INTEGER) AS first_series_success,
    CASE WHEN drive_after_interception = 1 OR drive_after_fumble_lost = 1 OR drive_after_fourth_down_failed = 1
           OR drive_after_safety = 1 OR drive_after_blocked_kick = 1 THEN 'BD_Drive' ELSE 'NBD_Drive' END AS BD_drive,
    CASE WHEN first_play_safety = 1 THEN 'safety'
         WHEN first_play_interception = 1 OR first_play_fumble_lost = 1 THEN 'turnover'
         WHEN first_play_interception = 0 AND first_play_fumble_lost = 0 AND first_play_touchdown = 1 THEN 'touchdown'
         WHEN first_play_yards_gained < 0 THEN 'loss of yardage'
         WHEN first_play_yards_gained <= 3 THEN '0-3 yards gained'
         WHEN first_play_yards_gained <= 6 THEN '4-6 yards gained'
         WHEN first_play_yards_gained <= 9 THEN '7-9 yards gained'
         WHEN first_play_yards_gained <= 29 THEN '10-29 yards gained'
         WHEN first_play_yards_gained <= 49 THEN '30-49 yards gained'
         WHEN first_play_yards_gained >= 50 THEN '50+ yards gained' END AS first_play,
    CASE WHEN defensive_touchdown_on_drive = 1 THEN 'defensive touchdown'
         WHEN safety_on_drive = 1 THEN 'safety'
         WHEN made_field_goal_on_drive = 1 THEN 'field goal'
         WHEN td_sum = 1 AND defensive_touchdown_on_drive = 0 THEN 'touchdown'
         ELSE 'no points' END AS drive_result
  FROM rolled
)
SELECT * FROM classified
WHERE game_id IS NOT NULL AND drive IS NOT NULL AND drive_start_quarter IS NOT NULL AND starting_position IS NOT NULL
  AND drive_first_downs IS NOT NULL AND drive_ended_with_score IS NOT NULL
  AND first_play_yards_gained IS NOT NULL AND first_play_touchdown IS NOT NULL AND first_play_safety IS NOT NULL
  AND first_play_interception IS NOT NULL AND first_play_fumble_lost IS NOT NULL
  AND drive_after_safety IS NOT NULL AND first_series_success IS NOT NULL AND first_play IS NOT NULL
