-- The cohorts' difference in first-play touchdowns, by kind of call.
WITH firsts AS (
  SELECT DISTINCT ON (game_id, drive, drive_start_quarter, starting_position, drive_first_downs, drive_ended_with_score)
    s.*, CASE WHEN s.play_type = 'pass' AND r."desc" ILIKE '%pass deep%' THEN 'deep pass' WHEN s.play_type = 'pass' THEN 'other pass'
      WHEN s.play_type = 'run' THEN 'run' ELSE 'other' END AS call
  FROM _study_plays s JOIN (SELECT DISTINCT play_key, "desc" FROM pro_plays) r ON r.play_key = s.play_key
  ORDER BY game_id, drive, drive_start_quarter, starting_position, drive_first_downs, drive_ended_with_score, season, play_seq, s.play_key
), d AS (
  SELECT t.BD_drive = 'BD_Drive' AS bd, t.first_play = 'touchdown' AS td, f.call FROM drive_table t
  JOIN firsts f USING (game_id, drive, drive_start_quarter, starting_position, drive_first_downs, drive_ended_with_score)
), rates AS (
  SELECT call,
    count(*) FILTER (bd) / nullif((SELECT count(*) FROM d WHERE bd), 0) AS bd_share, avg(td::INTEGER) FILTER (bd) AS bd_rate,
    count(*) FILTER (NOT bd) / nullif((SELECT count(*) FROM d WHERE NOT bd), 0) AS nbd_share, avg(td::INTEGER) FILTER (NOT bd) AS nbd_rate
  FROM d GROUP BY call
)
SELECT *, (bd_share - nbd_share) * (coalesce(bd_rate, nbd_rate) + coalesce(nbd_rate, bd_rate)) / 2 AS call_effect,
  (coalesce(bd_rate, nbd_rate) - coalesce(nbd_rate, bd_rate)) * (bd_share + nbd_share) / 2 AS success_effect
FROM rates
