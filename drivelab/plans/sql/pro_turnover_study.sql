-- Pro touchdown rates after turnovers, 2014-2019 read on their own.
WITH typed AS (
  SELECT season, game_id, play_seq, play_key,
    CAST(CASE WHEN NOT isnan(drive) THEN drive END AS INTEGER) AS drive,
    CAST(CASE WHEN NOT isnan(yardline_100) THEN yardline_100 END AS INTEGER) AS yardline_100,
    CASE WHEN interception = 1 OR fumble_lost = 1 THEN 1 ELSE 0 END AS turnover, special, td_team
  FROM pro_plays WHERE season BETWEEN 2014 AND 2019
), flagged AS (
  SELECT *, row_number() OVER w AS pos,
    CASE lag(turnover) OVER w WHEN 1 THEN 'yes' WHEN 0 THEN 'no' END AS flag
  FROM typed WINDOW w AS (ORDER BY season NULLS FIRST, game_id NULLS FIRST, play_seq NULLS FIRST, play_key NULLS FIRST)
), drives AS (
  SELECT game_id, drive, first(yardline_100 ORDER BY pos NULLS FIRST) AS y0, first(flag ORDER BY pos NULLS FIRST) AS drive_after_turnover,
    count(td_team) AS touchdown
  FROM flagged WHERE special = 0 GROUP BY game_id, drive
)
SELECT drive_after_turnover, CAST(ceil(y0 / 10.0) AS INTEGER) AS starting_position, avg(touchdown) AS td_percentage
FROM drives
WHERE drive IS NOT NULL AND drive_after_turnover IS NOT NULL AND ceil(y0 / 10.0) BETWEEN 1 AND 10
GROUP BY ALL
