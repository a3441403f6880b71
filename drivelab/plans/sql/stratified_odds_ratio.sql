-- Mantel-Haenszel odds ratio of scoring for BD drives, pooled over starting buckets.
WITH s AS (
  SELECT starting_position,
    count(*) FILTER (WHERE BD_drive = 'BD_Drive' AND drive_result IN ('touchdown', 'field goal')) AS a,
    count(*) FILTER (WHERE BD_drive = 'BD_Drive' AND drive_result NOT IN ('touchdown', 'field goal')) AS b,
    count(*) FILTER (WHERE BD_drive = 'NBD_Drive' AND drive_result IN ('touchdown', 'field goal')) AS c,
    count(*) FILTER (WHERE BD_drive = 'NBD_Drive' AND drive_result NOT IN ('touchdown', 'field goal')) AS d,
    count(*) AS n
  FROM drive_table GROUP BY starting_position
)
SELECT CASE WHEN sum(b * c / n) <> 0 THEN sum(a * d / n) / sum(b * c / n) END AS odds_ratio,
  count(*) FILTER (WHERE a + b > 0 AND c + d > 0) AS strata
FROM s
