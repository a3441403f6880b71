-- Play keys delivered more than once, with their copies and kept position.
SELECT play_key, count(*) AS copies,
  count(DISTINCT (season, game_id, play_seq, drive, game_half, qtr, posteam, defteam, play_type, down, ydstogo,
    yardline_100, score_differential, yards_gained, touchdown, interception, fumble_lost, fourth_down_failed,
    safety, punt_blocked, field_goal_result, drive_first_downs, drive_ended_with_score, td_team, special, "desc",
    ingested_at)) = 1 AS identical,
  arg_max(game_id, (ingested_at, play_seq)) AS game_id,
  arg_max(play_seq, (ingested_at, play_seq)) AS play_seq
FROM pro_plays GROUP BY play_key HAVING count(*) >= 2
