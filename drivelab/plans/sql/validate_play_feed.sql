-- Rows breaking each validation rule of the raw play feed.
WITH d AS (
  SELECT season, game_id, play_seq, count(*) AS versions FROM (SELECT DISTINCT * FROM pro_plays)
  GROUP BY season, game_id, play_seq
), r AS (
  SELECT p.*, coalesce(d.versions, 1) >= 2 AS conflict FROM pro_plays p
  LEFT JOIN d ON p.season = d.season AND p.game_id = d.game_id AND p.play_seq = d.play_seq
), rules AS (
  SELECT 'missing order key' AS rule FROM r WHERE season IS NULL OR game_id IS NULL OR play_seq IS NULL
  UNION ALL SELECT 'missing drive' FROM r WHERE drive IS NULL OR isnan(drive)
  UNION ALL SELECT 'not a whole number' FROM r WHERE
    list_bool_or([coalesce(isinf(x) OR (isfinite(x) AND x <> floor(x)), false)
      FOR x IN [drive, qtr, down, ydstogo, yardline_100, score_differential, yards_gained, touchdown, interception,
                fumble_lost, fourth_down_failed, safety, punt_blocked, drive_first_downs, drive_ended_with_score,
                special]])
  UNION ALL SELECT 'conflicting order key' FROM r WHERE conflict
)
SELECT rule, count(*) AS bad_rows FROM rules GROUP BY rule
