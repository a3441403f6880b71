-- (game_id, drive) groups whose drive-level values disagree; null counts as a value.
WITH t AS (
  SELECT game_id, CAST(CASE WHEN NOT isnan(drive) THEN drive END AS INTEGER) AS drive,
    CAST(CASE WHEN NOT isnan(drive_first_downs) THEN drive_first_downs END AS INTEGER) AS fd,
    CAST(CASE WHEN NOT isnan(drive_ended_with_score) THEN drive_ended_with_score END AS INTEGER) AS sc
  FROM pro_plays
)
SELECT game_id, drive,
  count(DISTINCT fd) + max(CASE WHEN fd IS NULL THEN 1 ELSE 0 END) AS first_down_values,
  count(DISTINCT sc) + max(CASE WHEN sc IS NULL THEN 1 ELSE 0 END) AS score_values
FROM t GROUP BY game_id, drive
HAVING count(DISTINCT fd) + max(CASE WHEN fd IS NULL THEN 1 ELSE 0 END) >= 2
    OR count(DISTINCT sc) + max(CASE WHEN sc IS NULL THEN 1 ELSE 0 END) >= 2
