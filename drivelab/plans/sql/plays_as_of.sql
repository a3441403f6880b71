-- The corrected play table as known at 2015-01-01 00:00:00.
WITH p AS (SELECT * FROM pro_plays WHERE ingested_at <= TIMESTAMP '2015-01-01 00:00:00'),
w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY play_key ORDER BY updated_at DESC, update_id DESC) AS rn
    FROM pro_play_updates WHERE updated_at <= TIMESTAMP '2015-01-01 00:00:00'
  ) WHERE rn = 1
)
SELECT p.* FROM p WHERE p.play_key NOT IN (SELECT play_key FROM w)
UNION ALL
SELECT play_key, season, game_id, play_seq, drive, game_half, qtr, posteam, defteam, play_type, down, ydstogo,
  yardline_100, score_differential, yards_gained, touchdown, interception, fumble_lost, fourth_down_failed,
  safety, punt_blocked, field_goal_result, drive_first_downs, drive_ended_with_score, td_team, special, "desc",
  ingested_at
FROM w WHERE op = 'upsert'
