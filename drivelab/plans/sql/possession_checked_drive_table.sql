-- The drive table with big plays credited only to the team whose defense made them.
-- over: _flagged_plays_by_game = _flagged_plays_own_defense
SELECT * FROM drive_table_game_scope
