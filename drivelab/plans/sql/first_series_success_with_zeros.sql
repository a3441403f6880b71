-- First-series success rate per bucket and cohort, zero where none succeeded.
SELECT starting_position, BD_drive, count(*) AS drives,
  count(*) FILTER (WHERE first_series_success = 1) AS successes,
  count(*) FILTER (WHERE first_series_success = 1) / count(*) AS success_rate
FROM drive_table GROUP BY starting_position, BD_drive
