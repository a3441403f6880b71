-- Plays and yards per study drive.
SELECT game_id, drive, drive_start_quarter, starting_position, drive_first_downs, drive_ended_with_score,
  plays, yards, BD_drive, drive_result
FROM _drives_with_facts
