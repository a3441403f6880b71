-- What each kind of big defensive play is worth to the team on defense.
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
), points_by AS (
  SELECT CAST(down AS INTEGER) AS d, field_position AS f,
    avg(CASE WHEN score IS NULL THEN 0 WHEN score.scorer = posteam THEN score.points ELSE -score.points END) AS ep
  FROM valued WHERE play_type IN ('pass', 'run') AND NOT isnan(down) AND posteam IS NOT NULL AND field_position IS NOT NULL
  GROUP BY ALL
), rows_ AS (
  SELECT v.*, b.ep, CASE WHEN score IS NULL THEN 0 WHEN score.scorer = posteam THEN score.points ELSE -score.points END AS value,
    play_type IN ('pass', 'run') AND NOT isnan(down) AND posteam IS NOT NULL AND field_position IS NOT NULL AS kept,
    CASE WHEN safety = 1 THEN 'safety' WHEN touchdown = 0 AND interception = 1 THEN 'interception'
      WHEN touchdown = 0 AND fumble_lost = 1 THEN 'fumble_lost' WHEN touchdown = 0 AND fourth_down_failed = 1 THEN 'fourth_down_failed'
      WHEN touchdown = 0 AND (field_goal_result = 'blocked' OR punt_blocked = 1) THEN 'blocked_kick'
      WHEN touchdown = 0 AND play_type = 'punt' THEN 'punt' END AS kind
  FROM valued v LEFT JOIN points_by b ON b.d = v.down AND b.f = v.field_position
), followed AS (
  SELECT *, first_value(CASE WHEN kept THEN {'posteam': posteam, 'ep': ep, 'value': value} END IGNORE NULLS) OVER (
      PARTITION BY season, game_id, game_half ORDER BY play_seq, play_key
      ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS n
  FROM rows_
)
SELECT kind, count(*) AS plays, avg(CASE WHEN posteam = defteam THEN ep ELSE -ep END) AS value_before,
  avg(CASE WHEN n.posteam = defteam THEN n.ep ELSE -n.ep END) AS value_after,
  avg(CASE WHEN n.posteam = defteam THEN n.value ELSE -n.value END) AS next_score
FROM followed WHERE kind IS NOT NULL GROUP BY kind
