-- The drive table's rules applied to college plays.
-- over: pro_plays = _college_as_pro
WITH numbers AS (SELECT drive_id, row_number() OVER (ORDER BY drive_id) AS drive FROM (SELECT DISTINCT drive_id FROM college_plays))
SELECT CAST(d.game_id AS BIGINT) AS game_id, n.drive_id, d.* EXCLUDE (game_id, drive)
FROM drive_table d JOIN numbers n ON n.drive = d.drive
