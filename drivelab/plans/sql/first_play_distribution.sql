-- Share of each first-play class within each cohort, with a percent label.
SELECT BD_drive, first_play, count, prop, printf('%.1f%%', prop * 100) AS label
FROM (
  SELECT BD_drive, first_play, count(*) AS count,
    count(*) / sum(count(*)) OVER (PARTITION BY BD_drive) AS prop
  FROM drive_table GROUP BY BD_drive, first_play
)
