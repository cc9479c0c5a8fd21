-- Top five teams per category and season, ties kept.
WITH shares AS (
  {build_share_tables}
),
team_rows AS (
  SELECT metric_type, seas, team, category, CAST(sum(plays) AS BIGINT) AS team_plays
  FROM shares WHERE team IS NOT NULL GROUP BY metric_type, seas, team, category
),
league AS (
  SELECT metric_type, seas, category, sum(plays) AS cat_plays FROM shares GROUP BY metric_type, seas, category
),
season_total AS (
  SELECT metric_type, seas, sum(plays) AS all_plays FROM shares GROUP BY metric_type, seas
),
tvl AS (
  SELECT t.metric_type, t.seas, t.team, t.category, t.team_plays,
         t.team_plays / sum(t.team_plays) OVER (PARTITION BY t.metric_type, t.seas, t.team) AS team_share,
         l.cat_plays / s.all_plays AS league_share
  FROM team_rows t
  JOIN league l ON l.metric_type = t.metric_type AND l.seas IS NOT DISTINCT FROM t.seas
                AND l.category IS NOT DISTINCT FROM t.category
  JOIN season_total s ON s.metric_type = t.metric_type AND s.seas IS NOT DISTINCT FROM t.seas
)
SELECT metric_type, seas, category, team, team_share, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT *, 1 + (SELECT count(*) FROM tvl b WHERE b.metric_type = a.metric_type AND b.seas IS NOT DISTINCT FROM a.seas
                 AND b.category = a.category AND b.team_share > a.team_share) AS rnk
  FROM tvl a WHERE category IS NOT NULL
) WHERE rnk <= 5
