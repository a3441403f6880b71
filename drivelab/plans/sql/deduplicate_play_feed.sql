-- Each play once, as last delivered.
SELECT *, (SELECT count(DISTINCT o.play_key) FROM pro_plays o
           WHERE o.season = p.season AND o.game_id = p.game_id AND o.play_seq = p.play_seq) AS deliveries
FROM pro_plays p
QUALIFY row_number() OVER (PARTITION BY season, game_id, play_seq ORDER BY ingested_at DESC, play_key DESC) = 1
