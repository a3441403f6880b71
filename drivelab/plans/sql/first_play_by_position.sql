-- Per bucket and first-play class, each cohort's share of its bucket, rounded half to even.
WITH cells AS (
  SELECT starting_position, first_play,
    count(*) FILTER (WHERE BD_drive = 'BD_Drive') AS bd,
    count(*) FILTER (WHERE BD_drive = 'NBD_Drive') AS nbd
  FROM drive_table GROUP BY starting_position, first_play
), tot AS (
  SELECT *, sum(bd) OVER (PARTITION BY starting_position) AS bd_t,
    sum(nbd) OVER (PARTITION BY starting_position) AS nbd_t
  FROM cells
)
SELECT starting_position, first_play,
  CASE WHEN bd_t > 0 THEN round_even(bd * 10000.0 / bd_t, 0) / 10000 END AS BD_Drive,
  CASE WHEN nbd_t > 0 THEN round_even(nbd * 10000.0 / nbd_t, 0) / 10000 END AS NBD_Drive
FROM tot
