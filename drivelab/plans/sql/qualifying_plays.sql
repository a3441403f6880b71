-- Plays the main study keeps, with each drive's start quarter and bucket.
SELECT play_key, season, game_id, play_seq, drive, drive_start_quarter, starting_position FROM _study_plays
