-- Drives per level of each categorical drive-table column; closed lists report zero counts.
WITH sp AS (SELECT unnest(['1-10', '11-20', '21-30', '31-40', '41-50', '51-60', '61-70', '71-80', '81-90', '91-100']) AS level),
fp AS (SELECT unnest(['safety', 'turnover', 'loss of yardage', '0-3 yards gained', '4-6 yards gained', '7-9 yards gained',
  '10-29 yards gained', '30-49 yards gained', '50+ yards gained', 'touchdown']) AS level)
SELECT 'starting_position' AS "column", sp.level, count(d.game_id) AS drives
FROM sp LEFT JOIN drive_table d ON d.starting_position = sp.level GROUP BY sp.level
UNION ALL
SELECT 'first_play', fp.level, count(d.game_id) FROM fp LEFT JOIN drive_table d ON d.first_play = fp.level GROUP BY fp.level
UNION ALL
SELECT 'first_series_success', CAST(first_series_success AS VARCHAR), count(*) FROM drive_table GROUP BY 2
UNION ALL
SELECT 'BD_drive', BD_drive, count(*) FROM drive_table GROUP BY 2
UNION ALL
SELECT 'drive_result', drive_result, count(*) FROM drive_table GROUP BY 2
