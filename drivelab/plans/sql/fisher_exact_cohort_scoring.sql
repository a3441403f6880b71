-- Two-sided Fisher exact test of cohort by scoring, and the sample odds ratio.
WITH c AS (
  SELECT
    count(*) FILTER (WHERE BD_drive = 'BD_Drive' AND drive_result IN ('touchdown', 'field goal')) AS a,
    count(*) FILTER (WHERE BD_drive = 'BD_Drive' AND drive_result NOT IN ('touchdown', 'field goal')) AS b,
    count(*) FILTER (WHERE BD_drive = 'NBD_Drive' AND drive_result IN ('touchdown', 'field goal')) AS c,
    count(*) FILTER (WHERE BD_drive = 'NBD_Drive' AND drive_result NOT IN ('touchdown', 'field goal')) AS d
  FROM drive_table
), m AS (
  SELECT a, b, c, d, a + b AS n1, a + c AS k, a + b + c + d AS n FROM c
), lp AS (
  SELECT m.a, t.x,
    lgamma(k + 1) + lgamma(n - k + 1) + lgamma(n1 + 1) + lgamma(n - n1 + 1) - lgamma(n + 1)
      - lgamma(t.x + 1) - lgamma(k - t.x + 1) - lgamma(n1 - t.x + 1) - lgamma(n - n1 - k + t.x + 1) AS lp
  FROM m, generate_series(greatest(0, k - (n - n1)), least(k, n1)) AS t(x)
  WHERE n1 > 0 AND n1 < n
), obs AS (SELECT lp AS olp FROM lp WHERE x = a)
SELECT
  CASE WHEN (SELECT n1 FROM m) = 0 OR (SELECT n1 = n FROM m) THEN 1.0
       ELSE least(1.0, (SELECT sum(exp(lp)) FROM lp, obs WHERE lp <= olp + ln(1 + 1e-7))) END AS p_value,
  (SELECT CASE WHEN b * c <> 0 THEN (a * d) / (b * c) END FROM m) AS odds_ratio
