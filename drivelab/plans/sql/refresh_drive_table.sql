-- The published drive table once every play and correction has been applied.
-- over: pro_plays = upsert_play_corrections
SELECT * FROM drive_table
