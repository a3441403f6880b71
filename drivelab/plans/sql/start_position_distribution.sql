-- Share of each starting bucket within each cohort.
SELECT BD_drive, starting_position, count(*) AS count,
  count(*) / sum(count(*)) OVER (PARTITION BY BD_drive) AS share
FROM drive_table GROUP BY BD_drive, starting_position
