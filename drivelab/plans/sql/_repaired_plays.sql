-- Plays once each, those of the placeholder game under their own game or left out.
-- over: pro_plays = _single_plays
SELECT p.* REPLACE (coalesce(r.matched_game_id, p.game_id) AS game_id)
FROM pro_plays p LEFT JOIN resolve_unmatched_plays r ON r.play_key = p.play_key
WHERE p.game_id <> 'UNK' OR r.status = 'matched'
