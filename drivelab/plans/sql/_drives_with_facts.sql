-- The drive table joined to its per-drive facts on the six drive keys.
SELECT t.*, f.season, f.play_type, f.plays, f.yards
FROM drive_table t JOIN _drive_facts f
  ON t.game_id = f.game_id AND t.drive = f.drive AND t.drive_start_quarter = f.drive_start_quarter
  AND t.starting_position = f.starting_position AND t.drive_first_downs = f.drive_first_downs
  AND t.drive_ended_with_score = f.drive_ended_with_score
