-- Study drives per season and the share after a big defensive play.
SELECT season, count(*) AS drives, count(*) FILTER (WHERE BD_drive = 'BD_Drive') AS bd_drives,
  count(*) FILTER (WHERE BD_drive = 'BD_Drive') / count(*) AS bd_share
FROM _drives_with_facts GROUP BY season
