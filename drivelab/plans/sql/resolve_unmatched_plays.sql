-- For each play of the placeholder game: its scheduled game, if one alone fits best.
WITH u AS (
  SELECT DISTINCT ON (play_key) * FROM pro_plays WHERE game_id = 'UNK'
), candidates AS (
  SELECT u.play_key, g.game_id, g.game_date, max(g.game_date) OVER (PARTITION BY u.play_key) AS latest
  FROM u JOIN pro_games g ON g.season = u.season AND g.game_date <= CAST(u.ingested_at AS DATE)
    AND ((g.home_team = u.posteam AND g.away_team = u.defteam) OR (g.home_team = u.defteam AND g.away_team = u.posteam))
  WHERE g.game_id NOT IN (SELECT game_id FROM pro_plays WHERE game_id IS NOT NULL)
), best AS (
  SELECT play_key, count(*) AS games, min(game_id) AS game_id FROM candidates WHERE game_date = latest GROUP BY play_key
)
SELECT u.play_key, u.season, u.play_seq,
  CASE WHEN b.games IS NULL THEN 'no game' WHEN b.games = 1 THEN 'matched' ELSE 'ambiguous' END AS status,
  CASE WHEN b.games = 1 THEN b.game_id END AS matched_game_id
FROM u LEFT JOIN best b ON b.play_key = u.play_key
