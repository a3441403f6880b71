-- Drive-result shares on repaired plays.
-- over: pro_plays = _repaired_plays
SELECT BD_drive, drive_result, count(*) AS count,
  count(*) / sum(count(*)) OVER (PARTITION BY BD_drive) AS success_rate
FROM drive_table GROUP BY BD_drive, drive_result
