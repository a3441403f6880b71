-- Minimum, interpolated quartiles, mean and maximum of each numeric drive-table column.
WITH v AS (
  UNPIVOT (SELECT CAST(drive AS DOUBLE) AS drive, CAST(drive_start_quarter AS DOUBLE) AS drive_start_quarter,
    CAST(drive_first_downs AS DOUBLE) AS drive_first_downs, CAST(drive_ended_with_score AS DOUBLE) AS drive_ended_with_score,
    CAST(drive_after_interception AS DOUBLE) AS drive_after_interception,
    CAST(drive_after_fumble_lost AS DOUBLE) AS drive_after_fumble_lost,
    CAST(drive_after_fourth_down_failed AS DOUBLE) AS drive_after_fourth_down_failed,
    CAST(drive_after_safety AS DOUBLE) AS drive_after_safety, CAST(drive_after_blocked_kick AS DOUBLE) AS drive_after_blocked_kick,
    CAST(first_play_yards_gained AS DOUBLE) AS first_play_yards_gained, CAST(first_play_touchdown AS DOUBLE) AS first_play_touchdown,
    CAST(first_play_safety AS DOUBLE) AS first_play_safety, CAST(first_play_interception AS DOUBLE) AS first_play_interception,
    CAST(first_play_fumble_lost AS DOUBLE) AS first_play_fumble_lost,
    CAST(defensive_touchdown_on_drive AS DOUBLE) AS defensive_touchdown_on_drive,
    CAST(safety_on_drive AS DOUBLE) AS safety_on_drive, CAST(made_field_goal_on_drive AS DOUBLE) AS made_field_goal_on_drive,
    CAST(touchdown_on_drive AS DOUBLE) AS touchdown_on_drive
    FROM drive_table)
  ON COLUMNS(*) INTO NAME "column" VALUE x
)
SELECT "column", min(x) AS min, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, avg(x) AS mean,
  quantile_cont(x, 0.75) AS q3, max(x) AS max
FROM v GROUP BY "column"
