-- Drive-result shares per cohort within each starting bucket.
SELECT starting_position, BD_drive, drive_result, count(*) AS count,
  count(*) / sum(count(*)) OVER (PARTITION BY starting_position, BD_drive) AS share
FROM drive_table GROUP BY starting_position, BD_drive, drive_result
