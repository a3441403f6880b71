-- Every version of every play with the time it was valid.
WITH counted AS (
  SELECT * FROM pro_play_updates
  QUALIFY row_number() OVER (PARTITION BY play_key, updated_at ORDER BY update_id DESC) = 1
), versions AS (
  SELECT play_key, updated_at AS valid_from, update_id, op, * EXCLUDE (play_key, updated_at, update_id, op) FROM counted
  UNION ALL BY NAME
  SELECT DISTINCT ON (play_key) *, ingested_at AS valid_from FROM pro_plays p
  WHERE NOT EXISTS (SELECT 1 FROM pro_play_updates u WHERE u.play_key = p.play_key AND u.updated_at <= p.ingested_at)
), ended AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY play_key ORDER BY valid_from) AS valid_to FROM versions
)
SELECT play_key, valid_from, valid_to, update_id, * EXCLUDE (play_key, valid_from, valid_to, update_id, op)
FROM ended WHERE op IS NULL OR op <> 'delete'
