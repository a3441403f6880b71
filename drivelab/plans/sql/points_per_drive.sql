-- Mean points per drive by cohort and starting bucket.
SELECT BD_drive, starting_position, count(*) AS drives,
  avg(CASE drive_result WHEN 'touchdown' THEN 7 WHEN 'field goal' THEN 3 WHEN 'no points' THEN 0
                        WHEN 'safety' THEN -2 WHEN 'defensive touchdown' THEN -7 END) AS points_per_drive
FROM drive_table GROUP BY BD_drive, starting_position
