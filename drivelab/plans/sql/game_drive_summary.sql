-- Per game: study drives, big-play drives and how the drives ended.
SELECT game_id, count(*) AS drives,
  count(*) FILTER (WHERE BD_drive = 'BD_Drive') AS bd_drives,
  count(*) FILTER (WHERE drive_result = 'touchdown') AS touchdowns,
  count(*) FILTER (WHERE drive_result = 'field goal') AS field_goals,
  count(*) FILTER (WHERE drive_result = 'defensive touchdown') AS defensive_touchdowns,
  count(*) FILTER (WHERE drive_result = 'safety') AS safeties,
  count(*) FILTER (WHERE drive_result = 'no points') AS no_points
FROM drive_table GROUP BY game_id
