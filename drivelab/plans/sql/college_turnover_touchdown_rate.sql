-- Mean touchdowns per college drive by start bucket, after exactly one turnover versus none.
SELECT drive_after_turnover, starting_position, avg(touchdown) AS td_percentage
FROM college_turnover_drive_table WHERE drive_after_turnover IN (0, 1)
GROUP BY drive_after_turnover, starting_position
