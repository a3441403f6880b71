-- Mean value of the next score in the half, by down and field position.
WITH p AS (
  SELECT DISTINCT ON (play_key) *,
    CASE WHEN td_team IS NOT NULL THEN 7 WHEN field_goal_result = 'made' THEN 3 WHEN safety = 1 THEN 2 END AS points,
    CASE WHEN td_team IS NOT NULL THEN td_team WHEN field_goal_result = 'made' THEN posteam WHEN safety = 1 THEN defteam END AS scorer
  FROM pro_plays
), valued AS (
  SELECT *, first_value(CASE WHEN points IS NOT NULL THEN {'points': points, 'scorer': scorer} END IGNORE NULLS) OVER (
      PARTITION BY season, game_id, game_half ORDER BY play_seq, play_key
      ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS score,
    list_extract(['1-10', '11-20', '21-30', '31-40', '41-50', '51-60', '61-70', '71-80', '81-90', '91-100'],
      CASE WHEN yardline_100 > 0 AND yardline_100 <= 100 THEN CAST(ceil(yardline_100 / 10) AS INTEGER) END) AS field_position
  FROM p
)
SELECT CAST(down AS INTEGER) AS down, field_position, count(*) AS plays,
  avg(CASE WHEN score IS NULL THEN 0 WHEN score.scorer = posteam THEN score.points ELSE -score.points END) AS expected_points
FROM valued
WHERE play_type IN ('pass', 'run') AND NOT isnan(down) AND posteam IS NOT NULL AND field_position IS NOT NULL
GROUP BY ALL
