-- Plays, games and late plays per arrival date and season over the whole feed.
WITH p AS (SELECT game_id, season, CAST(ingested_at AS DATE) AS ingest_date FROM pro_plays),
f AS (SELECT game_id, min(ingest_date) AS first_date FROM p GROUP BY game_id)
SELECT ingest_date, season, count(*) AS plays, count(DISTINCT game_id) AS games,
  count(*) FILTER (WHERE ingest_date - first_date > 30) AS late_plays
FROM p JOIN f USING (game_id)
GROUP BY ingest_date, season
