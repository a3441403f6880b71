-- Per game_id: positions, copies, gaps and conflicting positions.
WITH d AS (
  SELECT *, count(*) AS c FROM pro_plays GROUP BY ALL
), s AS (
  SELECT game_id, play_seq, sum(c) AS rows, count(*) AS versions FROM d GROUP BY game_id, play_seq
)
SELECT s.game_id, CAST(sum(rows) AS BIGINT) AS rows, count(*) AS distinct_seq,
  CAST(sum(rows) - sum(versions) AS BIGINT) AS repeated_rows,
  min(play_seq) AS first_seq, max(play_seq) AS last_seq,
  max(play_seq) - min(play_seq) + 1 - count(*) AS gaps,
  count(*) FILTER (WHERE versions >= 2) AS conflicting_seq,
  (SELECT count(DISTINCT season) FROM pro_plays p WHERE p.game_id = s.game_id) AS seasons
FROM s GROUP BY s.game_id
