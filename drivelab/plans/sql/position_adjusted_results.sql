-- Drive-result shares per cohort reweighted to the pooled bucket mix of buckets holding both cohorts.
WITH both_b AS (
  SELECT starting_position, count(*) AS nb FROM drive_table GROUP BY starting_position
  HAVING count(DISTINCT BD_drive) = 2
), w AS (
  SELECT starting_position, nb / sum(nb) OVER () AS wb FROM both_b
), cohort_n AS (
  SELECT starting_position, BD_drive, count(*) AS ncb FROM drive_table GROUP BY ALL
), results AS (
  SELECT DISTINCT drive_result FROM drive_table WHERE starting_position IN (SELECT starting_position FROM both_b)
), cohorts AS (
  SELECT DISTINCT BD_drive FROM drive_table WHERE starting_position IN (SELECT starting_position FROM both_b)
), cells AS (
  SELECT starting_position, BD_drive, drive_result, count(*) AS n FROM drive_table GROUP BY ALL
)
SELECT c.BD_drive, r.drive_result,
  coalesce((SELECT sum(w.wb * cells.n / cn.ncb) FROM cells JOIN w USING (starting_position)
            JOIN cohort_n cn USING (starting_position, BD_drive)
            WHERE cells.BD_drive = c.BD_drive AND cells.drive_result = r.drive_result), 0) AS adjusted_rate
FROM cohorts c, results r
