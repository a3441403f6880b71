-- How often a team's drive scores after its previous drive did or didn't.
WITH drives AS (
  SELECT DISTINCT ON (season, game_id, drive) season, game_id, drive, posteam AS team,
    CASE WHEN NOT isnan(drive_ended_with_score) THEN drive_ended_with_score = 1 END AS scored
  FROM pro_plays WHERE play_type IN ('pass', 'run') AND NOT isnan(drive)
  ORDER BY season, game_id, drive, play_seq, play_key
), paired AS (
  SELECT *, lag(scored) OVER (PARTITION BY season, game_id, team ORDER BY drive) AS before
  FROM drives WHERE team IS NOT NULL AND scored IS NOT NULL
)
SELECT season, team, count(*) FILTER (before) AS after_score, count(*) FILTER (NOT before) AS after_no_score,
  avg(scored::INTEGER) FILTER (before) AS rate_after_score, avg(scored::INTEGER) FILTER (NOT before) AS rate_after_no_score
FROM paired WHERE before IS NOT NULL GROUP BY season, team
