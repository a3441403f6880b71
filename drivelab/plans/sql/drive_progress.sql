-- Share of the distance to the end zone each pro drive covered over its passes and runs.
WITH typed AS (
  SELECT season, game_id, play_seq, play_key, play_type,
    CAST(CASE WHEN NOT isnan(drive) THEN drive END AS INTEGER) AS drive,
    CAST(CASE WHEN NOT isnan(yardline_100) THEN yardline_100 END AS INTEGER) AS yardline_100,
    CASE WHEN interception = 1 OR fumble_lost = 1 THEN 1 ELSE 0 END AS turnover, td_team
  FROM pro_plays WHERE season BETWEEN 1999 AND 2019
), flagged AS (
  SELECT *, row_number() OVER w AS pos,
    CASE lag(turnover) OVER w WHEN 1 THEN 'yes' WHEN 0 THEN 'no' END AS flag
  FROM typed WINDOW w AS (ORDER BY season NULLS FIRST, game_id NULLS FIRST, play_seq NULLS FIRST, play_key NULLS FIRST)
), drives AS (
  SELECT game_id, drive, first(yardline_100 ORDER BY pos NULLS FIRST) AS togo, last(yardline_100 ORDER BY pos NULLS FIRST) AS fin,
    first(flag ORDER BY pos NULLS FIRST) AS drive_after_turnover, count(td_team) AS touchdown
  FROM flagged WHERE play_type IN ('pass', 'run') GROUP BY game_id, drive
)
SELECT game_id, drive, togo AS drive_yards_to_go, fin AS drive_final_yard_line,
  CASE WHEN touchdown = 1 THEN 1.0 WHEN togo <> 0 THEN (togo - fin) / togo END AS drive_percent_yards_gained,
  drive_after_turnover, touchdown,
  CASE WHEN ceil(togo / 10.0) BETWEEN 1 AND 10 THEN CAST(ceil(togo / 10.0) AS INTEGER) END AS decile
FROM drives
