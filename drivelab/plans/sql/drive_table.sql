-- The classified drive table, written independently of the DataFrame code.
-- A play without a position sorts before the others, as everywhere in the library.
WITH typed AS (
  SELECT play_key, season, game_id, play_seq,
    CAST(CASE WHEN NOT isnan(drive) THEN drive END AS INTEGER) AS drive,
    game_half,
    CAST(CASE WHEN NOT isnan(qtr) THEN qtr END AS INTEGER) AS qtr,
    play_type,
    CAST(CASE WHEN NOT isnan(yardline_100) THEN yardline_100 END AS INTEGER) AS yardline_100,
    CAST(CASE WHEN NOT isnan(score_differential) THEN score_differential END AS INTEGER) AS score_differential,
    CAST(CASE WHEN NOT isnan(yards_gained) THEN yards_gained END AS INTEGER) AS yards_gained,
    CAST(CASE WHEN NOT isnan(touchdown) THEN touchdown END AS INTEGER) AS touchdown,
    CAST(CASE WHEN NOT isnan(interception) THEN interception END AS INTEGER) AS interception,
    CAST(CASE WHEN NOT isnan(fumble_lost) THEN fumble_lost END AS INTEGER) AS fumble_lost,
    CAST(CASE WHEN NOT isnan(fourth_down_failed) THEN fourth_down_failed END AS INTEGER) AS fourth_down_failed,
    CAST(CASE WHEN NOT isnan(safety) THEN safety END AS INTEGER) AS safety,
    CAST(CASE WHEN NOT isnan(punt_blocked) THEN punt_blocked END AS INTEGER) AS punt_blocked,
    field_goal_result,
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
),
q AS (
  SELECT s.*, st.drive_start_quarter,
    CASE CAST(ceil(st.y0 / 10.0) AS INTEGER)
      WHEN 1 THEN '1-10' WHEN 2 THEN '11-20' WHEN 3 THEN '21-30' WHEN 4 THEN '31-40' WHEN 5 THEN '41-50'
      WHEN 6 THEN '51-60' WHEN 7 THEN '61-70' WHEN 8 THEN '71-80' WHEN 9 THEN '81-90' WHEN 10 THEN '91-100'
    END AS starting_position
  FROM step1 s JOIN starts st ON s.game_id = st.game_id AND s.drive IS NOT DISTINCT FROM st.drive
  WHERE st.drive_start_quarter = 1 AND abs(s.score_differential) < 10
),
lagged AS (
  SELECT *,
    row_number() OVER w AS rn,
    lag(interception) OVER w AS p_int, lag(fumble_lost) OVER w AS p_fl,
    lag(fourth_down_failed) OVER w AS p_fdf, lag(safety) OVER w AS p_saf,
    lag(punt_blocked) OVER w AS p_pb, lag(touchdown) OVER w AS p_td,
    lag(CASE WHEN field_goal_result = 'blocked' THEN 1 ELSE 0 END) OVER w AS p_fgb
  FROM q WINDOW w AS (ORDER BY season NULLS FIRST, game_id NULLS FIRST, play_seq NULLS FIRST, play_key NULLS FIRST)
),
flags AS (
  SELECT *,
    CAST(CASE WHEN rn = 1 THEN 0 ELSE (p_int = 1 AND p_td = 0)::INTEGER END AS INTEGER) AS a_int,
    CAST(CASE WHEN rn = 1 THEN 0 ELSE (p_fl = 1 AND p_td = 0)::INTEGER END AS INTEGER) AS a_fl,
    CAST(CASE WHEN rn = 1 THEN 0 ELSE (p_fdf = 1 AND p_td = 0)::INTEGER END AS INTEGER) AS a_fdf,
    CAST(CASE WHEN rn = 1 THEN 0 ELSE p_saf END AS INTEGER) AS a_saf,
    CAST(CASE WHEN rn = 1 THEN 0 ELSE ((p_fgb = 1 OR p_pb = 1) AND p_td = 0)::INTEGER END AS INTEGER) AS a_bk,
    CASE WHEN interception = 1 OR fumble_lost = 1 THEN 1 ELSE 0 END AS turnover
  FROM lagged
),
rolled AS (
  SELECT game_id, drive, drive_start_quarter, starting_position, drive_first_downs, drive_ended_with_score,
    CAST(coalesce(sum(a_int), 0) AS BIGINT) AS drive_after_interception,
    CAST(coalesce(sum(a_fl), 0) AS BIGINT) AS drive_after_fumble_lost,
    CAST(coalesce(sum(a_fdf), 0) AS BIGINT) AS drive_after_fourth_down_failed,
    CAST(coalesce(sum(a_saf), 0) AS BIGINT) AS drive_after_safety,
    CAST(coalesce(sum(a_bk), 0) AS BIGINT) AS drive_after_blocked_kick,
    first(yards_gained ORDER BY season NULLS FIRST, play_seq NULLS FIRST, play_key NULLS FIRST) AS first_play_yards_gained,
    first(touchdown ORDER BY season NULLS FIRST, play_seq NULLS FIRST, play_key NULLS FIRST) AS first_play_touchdown,
    first(safety ORDER BY season NULLS FIRST, play_seq NULLS FIRST, play_key NULLS FIRST) AS first_play_safety,
    first(interception ORDER BY season NULLS FIRST, play_seq NULLS FIRST, play_key NULLS FIRST) AS first_play_interception,
    first(fumble_lost ORDER BY season NULLS FIRST, play_seq NULLS FIRST, play_key NULLS FIRST) AS first_play_fumble_lost,
    CAST(coalesce(sum((touchdown = 1 AND turnover = 1)::INTEGER), 0) AS BIGINT) AS defensive_touchdown_on_drive,
    CAST(coalesce(sum(safety), 0) AS BIGINT) AS safety_on_drive,
    CAST(count(*) FILTER (WHERE field_goal_result = 'made') AS BIGINT) AS made_field_goal_on_drive,
    coalesce(sum(touchdown), 0) AS td_sum
  FROM flags
  GROUP BY game_id, drive, drive_start_quarter, starting_position, drive_first_downs, drive_ended_with_score
),
classified AS (
  SELECT game_id, drive, drive_start_quarter, starting_position, drive_first_downs, drive_ended_with_score,
    drive_after_interception, drive_after_fumble_lost, drive_after_fourth_down_failed,
    drive_after_safety, drive_after_blocked_kick,
    first_play_yards_gained, first_play_touchdown, first_play_safety, first_play_interception, first_play_fumble_lost,
    defensive_touchdown_on_drive, safety_on_drive, made_field_goal_on_drive,
    CAST(CASE WHEN td_sum = 1 AND defensive_touchdown_on_drive = 0 THEN 1 ELSE 0 END AS INTEGER) AS touchdown_on_drive,
    CAST((drive_first_downs > 0 OR drive_ended_with_score > 0) AS INTEGER) AS first_series_success,
    CASE WHEN drive_after_interception = 1 OR drive_after_fumble_lost = 1 OR drive_after_fourth_down_failed = 1
           OR drive_after_safety = 1 OR drive_after_blocked_kick = 1 THEN 'BD_Drive' ELSE 'NBD_Drive' END AS BD_drive,
    CASE WHEN first_play_safety = 1 THEN 'safety'
         WHEN first_play_interception = 1 OR first_play_fumble_lost = 1 THEN 'turnover'
         WHEN first_play_interception = 0 AND first_play_fumble_lost = 0 AND first_play_touchdown = 1 THEN 'touchdown'
         WHEN first_play_yards_gained < 0 THEN 'loss of yardage'
         WHEN first_play_yards_gained <= 3 THEN '0-3 yards gained'
         WHEN first_play_yards_gained <= 6 THEN '4-6 yards gained'
         WHEN first_play_yards_gained <= 9 THEN '7-9 yards gained'
         WHEN first_play_yards_gained <= 29 THEN '10-29 yards gained'
         WHEN first_play_yards_gained <= 49 THEN '30-49 yards gained'
         WHEN first_play_yards_gained >= 50 THEN '50+ yards gained' END AS first_play,
    CASE WHEN defensive_touchdown_on_drive = 1 THEN 'defensive touchdown'
         WHEN safety_on_drive = 1 THEN 'safety'
         WHEN made_field_goal_on_drive = 1 THEN 'field goal'
         WHEN td_sum = 1 AND defensive_touchdown_on_drive = 0 THEN 'touchdown'
         ELSE 'no points' END AS drive_result
  FROM rolled
)
SELECT * FROM classified
WHERE game_id IS NOT NULL AND drive IS NOT NULL AND drive_start_quarter IS NOT NULL AND starting_position IS NOT NULL
  AND drive_first_downs IS NOT NULL AND drive_ended_with_score IS NOT NULL
  AND first_play_yards_gained IS NOT NULL AND first_play_touchdown IS NOT NULL AND first_play_safety IS NOT NULL
  AND first_play_interception IS NOT NULL AND first_play_fumble_lost IS NOT NULL
  AND drive_after_safety IS NOT NULL AND first_series_success IS NOT NULL AND first_play IS NOT NULL
