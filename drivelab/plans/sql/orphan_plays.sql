-- Plays whose game is not scheduled, or scheduled in another season.
SELECT p.game_id, p.season, count(*) AS plays,
  CASE WHEN max(g.game_id) IS NULL THEN 'unknown game' ELSE 'season mismatch' END AS reason
FROM pro_plays p LEFT JOIN pro_games g ON p.game_id = g.game_id
WHERE g.game_id IS NULL OR g.season IS DISTINCT FROM p.season
GROUP BY p.game_id, p.season
