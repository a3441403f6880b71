-- Per scheduled game: plays under its key, distinct drives and arrival span.
SELECT g.game_id, g.season, g.week, count(p.game_id) AS plays,
  count(DISTINCT CASE WHEN NOT isnan(p.drive) THEN CAST(p.drive AS INTEGER) END) AS drives,
  min(p.ingested_at) AS first_ingested_at, max(p.ingested_at) AS last_ingested_at
FROM pro_games g LEFT JOIN pro_plays p ON p.game_id = g.game_id AND p.season BETWEEN 1999 AND 2019
GROUP BY g.game_id, g.season, g.week
