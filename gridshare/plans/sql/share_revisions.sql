-- The play-by-play shares over the first and over the last version of every play, compared key by key.
WITH first_set AS (
  WITH pbp AS (SELECT * FROM main.pbp QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY updated_at) = 1)
  SELECT * FROM ({stream_pbp_shares})
),
last_set AS (
  WITH pbp AS (SELECT * FROM main.pbp QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY updated_at DESC) = 1)
  SELECT * FROM ({stream_pbp_shares})
),
both_sets AS (
  SELECT metric_type, seas, team, opp, week, category,
         coalesce(sum(plays) FILTER (v = 1), 0)::BIGINT AS first_plays, coalesce(sum(plays) FILTER (v = 2), 0)::BIGINT AS last_plays,
         coalesce(sum(rate) FILTER (v = 1), 0) AS first_rate, coalesce(sum(rate) FILTER (v = 2), 0) AS last_rate
  FROM (SELECT *, 1 AS v FROM first_set UNION ALL SELECT *, 2 AS v FROM last_set)
  GROUP BY ALL
)
SELECT * FROM both_sets WHERE first_plays <> last_plays OR first_rate <> last_rate
