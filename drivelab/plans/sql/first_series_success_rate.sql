-- First-series success rate per bucket and cohort, cells with at least one success.
SELECT starting_position, BD_drive, first_series_success, count, success_rate FROM (
  SELECT starting_position, BD_drive, first_series_success, count(*) AS count,
    count(*) / sum(count(*)) OVER (PARTITION BY starting_position, BD_drive) AS success_rate
  FROM drive_table GROUP BY starting_position, BD_drive, first_series_success
) WHERE first_series_success = 1
