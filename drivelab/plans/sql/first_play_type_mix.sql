-- Share of each first-play type per cohort.
SELECT BD_drive, play_type, count(*) AS count,
  count(*) / sum(count(*)) OVER (PARTITION BY BD_drive) AS share
FROM _drives_with_facts GROUP BY BD_drive, play_type
