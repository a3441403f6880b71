-- Plays whose corrections at the latest time disagree in op or in some value.
WITH latest AS (
  SELECT u.* FROM pro_play_updates u
  WHERE u.updated_at = (SELECT max(updated_at) FROM pro_play_updates v WHERE v.play_key = u.play_key)
), versions AS (
  SELECT play_key, updated_at, count(*) AS n FROM (
    SELECT DISTINCT play_key, updated_at, op, season, game_id, play_seq, drive, game_half, qtr, posteam, defteam,
      play_type, down, ydstogo, yardline_100, score_differential, yards_gained, touchdown, interception,
      fumble_lost, fourth_down_failed, safety, punt_blocked, field_goal_result, drive_first_downs,
      drive_ended_with_score, td_team, special, "desc", ingested_at
    FROM latest
  ) GROUP BY play_key, updated_at
)
SELECT l.play_key, l.updated_at, count(*) AS tied_corrections, max(l.update_id) AS winner,
  count(DISTINCT l.op) AS ops
FROM latest l JOIN versions v ON l.play_key = v.play_key
WHERE v.n >= 2
GROUP BY l.play_key, l.updated_at
HAVING count(*) >= 2
