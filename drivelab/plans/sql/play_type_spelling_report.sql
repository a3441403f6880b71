-- Every raw play_type spelling, its normal form, whether the study drops it, and sibling spellings.
WITH c AS (
  SELECT play_type, count(*) AS rows,
    regexp_replace(regexp_replace(lower(play_type), '^\s+|\s+$', '', 'g'), '[ _]+', '_', 'g') AS normalized,
    play_type IS NULL OR play_type IN ('kickoff', 'extra_point', 'no play') AS excluded
  FROM pro_plays GROUP BY play_type
)
SELECT *, count(*) OVER (PARTITION BY normalized) AS variants FROM c
