-- Pro and college touchdown rates after turnovers, by league, cohort and start bucket.
SELECT 'pro' AS league, drive_after_turnover AS cohort, starting_position, count(*) AS drives,
  avg(touchdown) AS td_percentage
FROM pro_turnover_drive_table GROUP BY ALL
UNION ALL
SELECT 'college', CASE WHEN drive_after_turnover = 1 THEN 'yes' ELSE 'no' END, starting_position, count(*),
  avg(touchdown)
FROM college_turnover_drive_table WHERE drive_after_turnover IN (0, 1) GROUP BY ALL
