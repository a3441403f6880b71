-- The de-duplicated plays without their number of deliveries.
SELECT * EXCLUDE (deliveries) FROM deduplicate_play_feed
