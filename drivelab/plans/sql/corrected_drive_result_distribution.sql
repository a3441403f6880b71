-- Drive-result shares over the play table with every correction applied.
-- over: pro_plays = upsert_play_corrections
SELECT BD_drive, drive_result, count(*) AS count,
  count(*) / sum(count(*)) OVER (PARTITION BY BD_drive) AS success_rate
FROM drive_table GROUP BY BD_drive, drive_result
