-- Scoring (touchdown or field goal) lift of each kind of big defensive play over NBD drives,
-- with the 95% log-scale interval of a ratio of two proportions.
WITH counts AS (
  SELECT count(*) FILTER (WHERE BD_drive = 'NBD_Drive') AS nbd_drives,
    count(*) FILTER (WHERE BD_drive = 'NBD_Drive' AND drive_result IN ('touchdown', 'field goal')) AS nbd_hits,
    count(*) FILTER (WHERE drive_after_interception = 1) AS n_interception,
    count(*) FILTER (WHERE drive_after_interception = 1 AND drive_result IN ('touchdown', 'field goal')) AS y_interception,
    count(*) FILTER (WHERE drive_after_fumble_lost = 1) AS n_fumble_lost,
    count(*) FILTER (WHERE drive_after_fumble_lost = 1 AND drive_result IN ('touchdown', 'field goal')) AS y_fumble_lost,
    count(*) FILTER (WHERE drive_after_fourth_down_failed = 1) AS n_fourth_down_failed,
    count(*) FILTER (WHERE drive_after_fourth_down_failed = 1 AND drive_result IN ('touchdown', 'field goal')) AS y_fourth_down_failed,
    count(*) FILTER (WHERE drive_after_safety = 1) AS n_safety,
    count(*) FILTER (WHERE drive_after_safety = 1 AND drive_result IN ('touchdown', 'field goal')) AS y_safety,
    count(*) FILTER (WHERE drive_after_blocked_kick = 1) AS n_blocked_kick,
    count(*) FILTER (WHERE drive_after_blocked_kick = 1 AND drive_result IN ('touchdown', 'field goal')) AS y_blocked_kick
  FROM drive_table
),
kinds AS (
  SELECT 'interception' AS trigger, n_interception AS drives, y_interception AS hits, nbd_drives, nbd_hits FROM counts
  UNION ALL SELECT 'fumble_lost', n_fumble_lost, y_fumble_lost, nbd_drives, nbd_hits FROM counts
  UNION ALL SELECT 'fourth_down_failed', n_fourth_down_failed, y_fourth_down_failed, nbd_drives, nbd_hits FROM counts
  UNION ALL SELECT 'safety', n_safety, y_safety, nbd_drives, nbd_hits FROM counts
  UNION ALL SELECT 'blocked_kick', n_blocked_kick, y_blocked_kick, nbd_drives, nbd_hits FROM counts
),
rates AS (
  SELECT *, CASE WHEN drives > 0 THEN hits / drives END AS rate,
    CASE WHEN nbd_drives > 0 THEN nbd_hits / nbd_drives END AS nbd_rate
  FROM kinds
),
lifts AS (
  SELECT *, CASE WHEN nbd_rate <> 0 THEN rate / nbd_rate END AS lift,
    CASE WHEN hits > 0 AND nbd_hits > 0
      THEN sqrt(1.0 / hits - 1.0 / drives + 1.0 / nbd_hits - 1.0 / nbd_drives) END AS log_se
  FROM rates
)
SELECT trigger, drives, hits, rate, nbd_drives, nbd_hits, nbd_rate, lift,
  lift * exp(-1.959963984540054 * log_se) AS lift_low,
  lift * exp(1.959963984540054 * log_se) AS lift_high
FROM lifts
