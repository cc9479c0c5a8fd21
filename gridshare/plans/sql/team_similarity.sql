-- Cosine similarity of season profiles, all team pairs.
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
),
entries AS (SELECT seas, team, metric_type, category, team_share AS v FROM tvl WHERE category IS NOT NULL),
profile_teams AS (SELECT DISTINCT seas, team FROM entries),
keys AS (SELECT DISTINCT seas, metric_type, category FROM entries),
dense AS (
  SELECT p.seas, p.team, k.metric_type, k.category, coalesce(e.v, 0) AS v
  FROM profile_teams p JOIN keys k ON k.seas IS NOT DISTINCT FROM p.seas
  LEFT JOIN entries e ON e.seas IS NOT DISTINCT FROM p.seas AND e.team = p.team
       AND e.metric_type = k.metric_type AND e.category = k.category
)
SELECT a.seas, a.team AS team_a, b.team AS team_b,
       CASE WHEN sqrt(sum(a.v * a.v)) * sqrt(sum(b.v * b.v)) > 0
            THEN sum(a.v * b.v) / (sqrt(sum(a.v * a.v)) * sqrt(sum(b.v * b.v))) END AS similarity
FROM dense a JOIN dense b ON a.seas IS NOT DISTINCT FROM b.seas AND a.metric_type = b.metric_type
     AND a.category = b.category AND a.team < b.team
GROUP BY a.seas, a.team, b.team
