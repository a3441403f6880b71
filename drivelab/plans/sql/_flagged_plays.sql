-- Qualifying plays with their five big-play flags, judged on the previous qualifying play in file order.
WITH typed AS (
  SELECT play_key, season, game_id, play_seq,
    CAST(CASE WHEN NOT isnan(touchdown) THEN touchdown END AS INTEGER) AS touchdown,
    CAST(CASE WHEN NOT isnan(interception) THEN interception END AS INTEGER) AS interception,
    CAST(CASE WHEN NOT isnan(fumble_lost) THEN fumble_lost END AS INTEGER) AS fumble_lost,
    CAST(CASE WHEN NOT isnan(fourth_down_failed) THEN fourth_down_failed END AS INTEGER) AS fourth_down_failed,
    CAST(CASE WHEN NOT isnan(safety) THEN safety END AS INTEGER) AS safety,
    CAST(CASE WHEN NOT isnan(punt_blocked) THEN punt_blocked END AS INTEGER) AS punt_blocked,
    field_goal_result
  FROM pro_plays
), q AS (
  -- The flags of a repeated row are equal on all its copies up to order, so
  -- rows are matched to their values by a numbering of identical copies.
  SELECT s.*, t.touchdown, t.interception, t.fumble_lost, t.fourth_down_failed, t.safety, t.punt_blocked,
    t.field_goal_result
  FROM (SELECT *, row_number() OVER (PARTITION BY play_key, season, game_id, play_seq) AS copy FROM _study_plays) s
  JOIN (SELECT DISTINCT ON (play_key, season, game_id, play_seq) * FROM typed) t
    USING (play_key, season, game_id, play_seq)
), lagged AS (
  SELECT *,
    row_number() OVER w AS rn,
    lag(interception) OVER w AS p_int, lag(fumble_lost) OVER w AS p_fl,
    lag(fourth_down_failed) OVER w AS p_fdf, lag(safety) OVER w AS p_saf,
    lag(punt_blocked) OVER w AS p_pb, lag(touchdown) OVER w AS p_td,
    lag(CASE WHEN field_goal_result = 'blocked' THEN 1 ELSE 0 END) OVER w AS p_fgb
  FROM q WINDOW w AS (ORDER BY season NULLS FIRST, game_id NULLS FIRST, play_seq NULLS FIRST, play_key NULLS FIRST, copy NULLS FIRST)
)
SELECT *,
  CAST(CASE WHEN rn = 1 THEN 0 ELSE (p_int = 1 AND p_td = 0)::INTEGER END AS INTEGER) AS after_interception,
  CAST(CASE WHEN rn = 1 THEN 0 ELSE (p_fl = 1 AND p_td = 0)::INTEGER END AS INTEGER) AS after_fumble_lost,
  CAST(CASE WHEN rn = 1 THEN 0 ELSE (p_fdf = 1 AND p_td = 0)::INTEGER END AS INTEGER) AS after_fourth_down_failed,
  CAST(CASE WHEN rn = 1 THEN 0 ELSE p_saf END AS INTEGER) AS after_safety,
  CAST(CASE WHEN rn = 1 THEN 0 ELSE ((p_fgb = 1 OR p_pb = 1) AND p_td = 0)::INTEGER END AS INTEGER) AS after_blocked_kick
FROM lagged
