-- Drive-result shares of college drives.
-- over: drive_table = college_drive_table
SELECT BD_drive, drive_result, count(*) AS count,
  count(*) / sum(count(*)) OVER (PARTITION BY BD_drive) AS success_rate
FROM drive_table GROUP BY BD_drive, drive_result
