-- Success of study drives by how the offense got the ball.
WITH p AS (
  SELECT *, CASE WHEN interception = 1 THEN 'interception' WHEN fumble_lost = 1 THEN 'fumble' WHEN fourth_down_failed = 1 THEN 'downs'
      WHEN field_goal_result = 'blocked' OR punt_blocked = 1 THEN 'blocked kick'
      WHEN play_type IN ('kickoff', 'punt', 'field_goal') THEN play_type ELSE 'other' END AS source
  FROM (SELECT DISTINCT ON (play_key) * FROM pro_plays) WHERE season BETWEEN 1999 AND 2019
), before AS (
  SELECT *, last_value(CASE WHEN play_type NOT IN ('no play', 'no_play') THEN source END IGNORE NULLS) OVER (
      PARTITION BY season, game_id ORDER BY play_seq, play_key ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM p
), opening AS (
  SELECT DISTINCT ON (game_id, drive) game_id, drive, coalesce(prior, 'other') AS ball_source FROM before
  WHERE game_half = 'Half1' AND play_type IS NOT NULL AND play_type NOT IN ('kickoff', 'extra_point', 'no play')
  ORDER BY game_id, drive, season, play_seq, play_key
)
SELECT o.ball_source, d.starting_position, count(*) AS drives, avg(d.first_series_success) AS first_series_rate,
  avg(CASE WHEN d.drive_result IN ('touchdown', 'field goal') THEN 1 ELSE 0 END) AS scoring_rate
FROM drive_table d JOIN opening o ON o.game_id = d.game_id AND o.drive = d.drive
GROUP BY ALL
