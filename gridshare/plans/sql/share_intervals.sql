-- Wilson 95% intervals of team season shares against the league share.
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
,
sized AS (
  SELECT *, sum(team_plays) OVER (PARTITION BY metric_type, seas, team) AS team_total FROM tvl
),
bounds AS (
  SELECT *,
         (team_share + 3.8414588206941254 / (2 * team_total)) / (1 + 3.8414588206941254 / team_total) AS center,
         1.959963984540054 * sqrt(team_share * (1 - team_share) / team_total
           + 3.8414588206941254 / (4 * team_total * team_total)) / (1 + 3.8414588206941254 / team_total) AS half
  FROM sized
)
SELECT metric_type, seas, team, category, team_plays, CAST(team_total AS BIGINT) AS team_total, team_share,
       center - half AS lower, center + half AS upper, league_share,
       league_share < center - half OR league_share > center + half AS differs
FROM bounds
