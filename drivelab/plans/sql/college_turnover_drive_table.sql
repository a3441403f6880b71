-- College drives per start bucket: plays after a turnover and touchdowns; a sum with a null is null.
WITH typed AS (
  SELECT season, game_id, play_seq, play_id, drive_id,
    CAST(CASE WHEN NOT isnan(drive_start_yards_to_goal) THEN drive_start_yards_to_goal END AS INTEGER) AS y,
    CAST(CASE WHEN NOT isnan(turnover) THEN turnover END AS INTEGER) AS turnover,
    CAST(CASE WHEN NOT isnan(touchdown) THEN touchdown END AS INTEGER) AS touchdown
  FROM college_plays WHERE season BETWEEN 2014 AND 2019
), lagged AS (
  SELECT *, lag(turnover) OVER (ORDER BY season NULLS FIRST, game_id NULLS FIRST, play_seq NULLS FIRST, play_id) AS lagged,
    CASE WHEN ceil(y / 10.0) BETWEEN 1 AND 10 THEN CAST(ceil(y / 10.0) AS INTEGER) END AS starting_position
  FROM typed
), g AS (
  SELECT drive_id, starting_position,
    CASE WHEN count(lagged) = count(*) THEN CAST(sum(lagged) AS BIGINT) END AS drive_after_turnover,
    CASE WHEN count(touchdown) = count(*) THEN CAST(sum(touchdown) AS BIGINT) END AS touchdown
  FROM lagged GROUP BY drive_id, starting_position
)
SELECT * FROM g
WHERE starting_position IS NOT NULL AND drive_after_turnover IS NOT NULL AND touchdown IS NOT NULL
