-- College plays in the form of pro plays; drives are numbered, as the pro feed's are small numbers.
WITH numbers AS (SELECT drive_id, row_number() OVER (ORDER BY drive_id) AS drive FROM (SELECT DISTINCT drive_id FROM college_plays))
SELECT c.play_id AS play_key, c.season, CAST(c.game_id AS VARCHAR) AS game_id, c.play_seq, CAST(n.drive AS DOUBLE) AS drive,
  s.game_half, s.qtr, CASE WHEN c.play_type IN ('Penalty', 'Timeout', 'End Period') THEN 'kickoff' ELSE '=' || c.play_type END AS play_type,
  c.drive_start_yards_to_goal AS yardline_100, s.score_differential, c.yards_gained, c.touchdown, s.interception, s.fumble_lost,
  s.fourth_down_failed, s.safety, s.punt_blocked, s.field_goal_result, s.drive_first_downs, s.drive_ended_with_score
FROM college_plays c JOIN college_play_states s ON s.play_id = c.play_id JOIN numbers n ON n.drive_id = c.drive_id
WHERE c.season BETWEEN 2014 AND 2019
