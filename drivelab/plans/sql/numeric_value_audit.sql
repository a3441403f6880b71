-- Per stored double column: nulls, NaNs, fractional and infinite values, finite min and max.
WITH v AS (
  UNPIVOT (SELECT drive, qtr, down, ydstogo, yardline_100, score_differential, yards_gained, touchdown,
                  interception, fumble_lost, fourth_down_failed, safety, punt_blocked, drive_first_downs,
                  drive_ended_with_score, special, row_number() OVER () AS rid FROM pro_plays)
  ON drive, qtr, down, ydstogo, yardline_100, score_differential, yards_gained, touchdown, interception,
     fumble_lost, fourth_down_failed, safety, punt_blocked, drive_first_downs, drive_ended_with_score, special
  INTO NAME "column" VALUE x
), n AS (
  SELECT "column", count(*) AS present,
    count(*) FILTER (WHERE isnan(x)) AS nan_rows,
    count(*) FILTER (WHERE isfinite(x) AND x <> floor(x)) AS fractional_rows,
    count(*) FILTER (WHERE isinf(x)) AS infinite_rows,
    min(x) FILTER (WHERE isfinite(x)) AS min, max(x) FILTER (WHERE isfinite(x)) AS max
  FROM v GROUP BY "column"
)
SELECT c."column", (SELECT count(*) FROM pro_plays) - coalesce(n.present, 0) AS null_rows,
  coalesce(nan_rows, 0) AS nan_rows, coalesce(fractional_rows, 0) AS fractional_rows,
  coalesce(infinite_rows, 0) AS infinite_rows, n.min, n.max
FROM (SELECT unnest(['drive', 'qtr', 'down', 'ydstogo', 'yardline_100', 'score_differential', 'yards_gained',
  'touchdown', 'interception', 'fumble_lost', 'fourth_down_failed', 'safety', 'punt_blocked',
  'drive_first_downs', 'drive_ended_with_score', 'special']) AS "column") c
LEFT JOIN n ON c."column" = n."column"
