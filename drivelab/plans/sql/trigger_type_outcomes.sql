-- Drive-result shares per kind of big defensive play; a drive can count for several kinds.
WITH kinds AS (
  SELECT 'interception' AS trigger, drive_result FROM drive_table WHERE drive_after_interception = 1
  UNION ALL SELECT 'fumble_lost', drive_result FROM drive_table WHERE drive_after_fumble_lost = 1
  UNION ALL SELECT 'fourth_down_failed', drive_result FROM drive_table WHERE drive_after_fourth_down_failed = 1
  UNION ALL SELECT 'safety', drive_result FROM drive_table WHERE drive_after_safety = 1
  UNION ALL SELECT 'blocked_kick', drive_result FROM drive_table WHERE drive_after_blocked_kick = 1
)
SELECT trigger, drive_result, count(*) AS count,
  count(*) / sum(count(*)) OVER (PARTITION BY trigger) AS share
FROM kinds GROUP BY trigger, drive_result
