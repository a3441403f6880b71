-- The typed play table the streaming ingest holds once the whole feed has arrived.
-- same: ingest_pro_plays
