-- College drives whose start distance changes between plays.
WITH t AS (
  SELECT drive_id, CAST(CASE WHEN NOT isnan(drive_start_yards_to_goal) THEN drive_start_yards_to_goal END AS INTEGER) AS y
  FROM college_plays
), b AS (
  SELECT *, CASE WHEN ceil(y / 10.0) BETWEEN 1 AND 10 THEN CAST(ceil(y / 10.0) AS INTEGER) END AS bucket FROM t
)
SELECT drive_id,
  count(DISTINCT y) + max(CASE WHEN y IS NULL THEN 1 ELSE 0 END) AS start_values,
  count(*) AS plays,
  count(DISTINCT bucket) + max(CASE WHEN bucket IS NULL THEN 1 ELSE 0 END) AS buckets
FROM b GROUP BY drive_id
HAVING count(DISTINCT y) + max(CASE WHEN y IS NULL THEN 1 ELSE 0 END) >= 2
