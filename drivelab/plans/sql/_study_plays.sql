-- Qualifying plays of the main study with their typed values and drive start attributes.
WITH typed AS (
  SELECT play_key, season, game_id, play_seq,
    CAST(CASE WHEN NOT isnan(drive) THEN drive END AS INTEGER) AS drive,
    game_half,
    CAST(CASE WHEN NOT isnan(qtr) THEN qtr END AS INTEGER) AS qtr,
    play_type,
    CAST(CASE WHEN NOT isnan(yardline_100) THEN yardline_100 END AS INTEGER) AS yardline_100,
    CAST(CASE WHEN NOT isnan(score_differential) THEN score_differential END AS INTEGER) AS score_differential,
    CAST(CASE WHEN NOT isnan(yards_gained) THEN yards_gained END AS INTEGER) AS yards_gained,
    CAST(CASE WHEN NOT isnan(drive_first_downs) THEN drive_first_downs END AS INTEGER) AS drive_first_downs,
    CAST(CASE WHEN NOT isnan(drive_ended_with_score) THEN drive_ended_with_score END AS INTEGER) AS drive_ended_with_score
  FROM pro_plays WHERE season BETWEEN 1999 AND 2019
),
step1 AS (
  SELECT * FROM typed
  WHERE game_half = 'Half1' AND play_type IS NOT NULL AND play_type NOT IN ('kickoff', 'extra_point', 'no play')
),
starts AS (
  SELECT game_id, drive,
    first(qtr ORDER BY season NULLS FIRST, play_seq NULLS FIRST, play_key NULLS FIRST) AS drive_start_quarter,
    first(yardline_100 ORDER BY season NULLS FIRST, play_seq NULLS FIRST, play_key NULLS FIRST) AS y0
  FROM step1 GROUP BY game_id, drive
)
SELECT s.*, st.drive_start_quarter,
  CASE CAST(ceil(st.y0 / 10.0) AS INTEGER)
    WHEN 1 THEN '1-10' WHEN 2 THEN '11-20' WHEN 3 THEN '21-30' WHEN 4 THEN '31-40' WHEN 5 THEN '41-50'
    WHEN 6 THEN '51-60' WHEN 7 THEN '61-70' WHEN 8 THEN '71-80' WHEN 9 THEN '81-90' WHEN 10 THEN '91-100'
  END AS starting_position
FROM step1 s JOIN starts st ON s.game_id = st.game_id AND s.drive IS NOT DISTINCT FROM st.drive
WHERE st.drive_start_quarter = 1 AND abs(s.score_differential) < 10
