-- The play table once every streamed correction has been applied.
-- same: upsert_play_corrections
