-- Scoring rate by how many drives the team has started since its defense's last big play.
-- over: pro_plays = _repaired_plays
WITH p AS (SELECT * FROM pro_plays WHERE season BETWEEN 1999 AND 2019),
drives AS (
  SELECT DISTINCT ON (season, game_id, drive) season, game_id, posteam AS team, play_seq, yardline_100, score_differential,
    CASE WHEN NOT isnan(drive_ended_with_score) THEN drive_ended_with_score = 1 END AS scored
  FROM p WHERE play_type IN ('pass', 'run') AND NOT isnan(drive) ORDER BY season, game_id, drive, play_seq, play_key
), known AS (SELECT * FROM drives WHERE team IS NOT NULL AND scored IS NOT NULL
), big AS (
  SELECT season, game_id, defteam AS team, play_seq FROM p
  WHERE safety = 1 OR (touchdown = 0 AND (interception = 1 OR fumble_lost = 1 OR fourth_down_failed = 1 OR punt_blocked = 1
    OR field_goal_result = 'blocked'))
), latest AS (
  SELECT d.*, (SELECT max(b.play_seq) FROM big b WHERE b.season = d.season AND b.game_id = d.game_id AND b.team = d.team
               AND b.play_seq < d.play_seq) AS since
  FROM known d
), counted AS (
  SELECT d.*, CASE WHEN since IS NULL THEN 0 ELSE (SELECT count(*) FROM known o WHERE o.season = d.season AND o.game_id = d.game_id
      AND o.team = d.team AND o.play_seq > d.since AND o.play_seq <= d.play_seq) END AS drives_since,
    list_extract(['1-10', '11-20', '21-30', '31-40', '41-50', '51-60', '61-70', '71-80', '81-90', '91-100'],
      CASE WHEN yardline_100 > 0 AND yardline_100 <= 100 THEN CAST(ceil(yardline_100 / 10) AS INTEGER) END) AS starting_position
  FROM latest d
)
SELECT CAST(drives_since AS INTEGER) AS drives_since, starting_position, count(*) AS drives, avg(scored::INTEGER) AS scoring_rate
FROM counted WHERE starting_position IS NOT NULL AND abs(score_differential) < 10 GROUP BY ALL
