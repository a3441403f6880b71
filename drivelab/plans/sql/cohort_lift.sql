-- Scoring (touchdown or field goal) rates of the two cohorts and their ratio.
SELECT bd_drives, nbd_drives, bd_hits, nbd_hits, bd_rate, nbd_rate,
  CASE WHEN nbd_rate <> 0 THEN bd_rate / nbd_rate END AS lift
FROM (
  SELECT *, CASE WHEN bd_drives > 0 THEN bd_hits / bd_drives END AS bd_rate,
    CASE WHEN nbd_drives > 0 THEN nbd_hits / nbd_drives END AS nbd_rate
  FROM (
    SELECT count(*) FILTER (WHERE BD_drive = 'BD_Drive') AS bd_drives,
      count(*) FILTER (WHERE BD_drive = 'NBD_Drive') AS nbd_drives,
      count(*) FILTER (WHERE BD_drive = 'BD_Drive' AND drive_result IN ('touchdown', 'field goal')) AS bd_hits,
      count(*) FILTER (WHERE BD_drive = 'NBD_Drive' AND drive_result IN ('touchdown', 'field goal')) AS nbd_hits
    FROM drive_table
  )
)
