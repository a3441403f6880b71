-- The winning correction per play: latest updated_at, then greatest update_id.
SELECT play_key, update_id, op, updated_at, corrections, tied FROM (
  SELECT play_key, update_id, op, updated_at,
    count(*) OVER (PARTITION BY play_key) AS corrections,
    count(*) OVER (PARTITION BY play_key, updated_at) > 1 AS tied,
    row_number() OVER (PARTITION BY play_key ORDER BY updated_at DESC, update_id DESC) AS rn
  FROM pro_play_updates
) WHERE rn = 1
