-- Per season: plays of scheduled games, late arrivals (over 7 days after kickoff), worst delay in days.
SELECT p.season, count(*) AS plays,
  count(*) FILTER (WHERE p.ingested_at > g.kickoff_at + INTERVAL 7 DAY) AS late,
  count(*) FILTER (WHERE p.ingested_at > g.kickoff_at + INTERVAL 7 DAY) / count(*) AS late_share,
  CAST(max(floor((epoch_us(p.ingested_at) - epoch_us(g.kickoff_at)) / 86400000000.0)) AS BIGINT) AS max_delay_days
FROM pro_plays p JOIN pro_games g ON p.game_id = g.game_id
WHERE g.kickoff_at IS NOT NULL
GROUP BY p.season
