-- How often the team with the ball goes on to win, by cohort and score at the start of the drive.
-- over: pro_plays = _repaired_plays
WITH firsts AS (
  SELECT DISTINCT ON (game_id, drive, drive_start_quarter, starting_position, drive_first_downs, drive_ended_with_score)
    s.*, r.posteam, r.defteam
  FROM _study_plays s JOIN (SELECT play_key, posteam, defteam FROM pro_plays) r ON r.play_key = s.play_key
  ORDER BY game_id, drive, drive_start_quarter, starting_position, drive_first_downs, drive_ended_with_score, season, play_seq, s.play_key
), points AS (
  SELECT season, game_id,
    CASE WHEN td_team IS NOT NULL THEN td_team WHEN field_goal_result = 'made' THEN posteam WHEN safety = 1 THEN defteam END AS team,
    sum(CASE WHEN td_team IS NOT NULL THEN 7 WHEN field_goal_result = 'made' THEN 3 WHEN safety = 1 THEN 2 END) AS points
  FROM pro_plays GROUP BY ALL
), d AS (
  SELECT t.BD_drive, f.score_differential,
    coalesce((SELECT points FROM points p WHERE p.season = f.season AND p.game_id = f.game_id AND p.team = f.posteam), 0)
    - coalesce((SELECT points FROM points p WHERE p.season = f.season AND p.game_id = f.game_id AND p.team = f.defteam), 0) AS ahead
  FROM drive_table t
  JOIN firsts f USING (game_id, drive, drive_start_quarter, starting_position, drive_first_downs, drive_ended_with_score)
  WHERE f.posteam IS NOT NULL AND f.defteam IS NOT NULL
)
SELECT BD_drive, score_differential, count(*) AS drives, count(*) FILTER (ahead > 0) AS wins, count(*) FILTER (ahead = 0) AS ties,
  count(*) FILTER (ahead > 0) / count(*) AS win_rate
FROM d GROUP BY BD_drive, score_differential
