-- Mean touchdowns per pro drive by turnover cohort and start bucket.
SELECT drive_after_turnover, starting_position, avg(touchdown) AS td_percentage
FROM pro_turnover_drive_table GROUP BY drive_after_turnover, starting_position
