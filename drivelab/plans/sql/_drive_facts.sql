-- Per study drive key: first play's season and type, play count and yards.
SELECT game_id, drive, drive_start_quarter, starting_position, drive_first_downs, drive_ended_with_score,
  first(season ORDER BY season NULLS FIRST, play_seq NULLS FIRST, play_key NULLS FIRST) AS season,
  first(play_type ORDER BY season NULLS FIRST, play_seq NULLS FIRST, play_key NULLS FIRST) AS play_type,
  count(*) AS plays,
  CAST(coalesce(sum(yards_gained), 0) AS BIGINT) AS yards
FROM _study_plays
GROUP BY game_id, drive, drive_start_quarter, starting_position, drive_first_downs, drive_ended_with_score
