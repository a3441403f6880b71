-- Drive-result shares per cohort and season of the drive's first play.
SELECT season, BD_drive, drive_result, count(*) AS count,
  count(*) / sum(count(*)) OVER (PARTITION BY season, BD_drive) AS share
FROM _drives_with_facts GROUP BY season, BD_drive, drive_result
