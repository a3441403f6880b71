-- Pro drives after dropping special-teams plays: start bucket, turnover flag of the previous row, touchdowns.
WITH typed AS (
  SELECT season, game_id, play_seq, play_key,
    CAST(CASE WHEN NOT isnan(drive) THEN drive END AS INTEGER) AS drive,
    CAST(CASE WHEN NOT isnan(yardline_100) THEN yardline_100 END AS INTEGER) AS yardline_100,
    CASE WHEN interception = 1 OR fumble_lost = 1 THEN 1 ELSE 0 END AS turnover,
    special, td_team
  FROM pro_plays WHERE season BETWEEN 1999 AND 2019
), flagged AS (
  SELECT *, CASE lag(turnover) OVER (ORDER BY season NULLS FIRST, game_id NULLS FIRST, play_seq NULLS FIRST, play_key NULLS FIRST)
    WHEN 1 THEN 'yes' WHEN 0 THEN 'no' END AS flag
  FROM typed
), drives AS (
  SELECT game_id, drive,
    first(yardline_100 ORDER BY season NULLS FIRST, play_seq NULLS FIRST, play_key NULLS FIRST) AS y0,
    first(flag ORDER BY season NULLS FIRST, play_seq NULLS FIRST, play_key NULLS FIRST) AS drive_after_turnover,
    count(td_team) AS touchdown
  FROM flagged WHERE special = 0 GROUP BY game_id, drive
)
SELECT game_id, drive,
  CASE WHEN ceil(y0 / 10.0) BETWEEN 1 AND 10 THEN CAST(ceil(y0 / 10.0) AS INTEGER) END AS starting_position,
  drive_after_turnover, touchdown
FROM drives
WHERE game_id IS NOT NULL AND drive IS NOT NULL AND drive_after_turnover IS NOT NULL
  AND ceil(y0 / 10.0) BETWEEN 1 AND 10
