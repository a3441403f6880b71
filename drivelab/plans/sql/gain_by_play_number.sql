-- Mean gain and conversion rate by a play's place in its drive, per cohort.
WITH kept AS (
  SELECT DISTINCT ON (s.play_key) s.*, d.BD_drive, r.ydstogo
  FROM _study_plays s
  JOIN drive_table d USING (game_id, drive, drive_start_quarter, starting_position, drive_first_downs, drive_ended_with_score)
  JOIN (SELECT DISTINCT play_key, CASE WHEN NOT isnan(ydstogo) THEN ydstogo END AS ydstogo FROM pro_plays) r ON r.play_key = s.play_key
  WHERE s.play_type IN ('pass', 'run')
), numbered AS (
  SELECT *, CAST(row_number() OVER (
      PARTITION BY game_id, drive, drive_start_quarter, starting_position, drive_first_downs, drive_ended_with_score
      ORDER BY season, play_seq, play_key) AS INTEGER) AS play_number
  FROM kept
)
SELECT BD_drive, play_number, count(*) AS plays, avg(yards_gained) AS mean_gain,
  avg(CAST(yards_gained >= ydstogo AS INTEGER)) AS conversion_rate
FROM numbered GROUP BY ALL
