-- Every team game of a season next to every category of the metric, missing shares written as 0.
WITH shares AS ({game_level_shares}),
results AS (
  SELECT game_id, season, home_team AS team, home_score - away_score AS margin FROM schedule
  UNION ALL SELECT game_id, season, away_team, away_score - home_score FROM schedule
),
games AS (
  SELECT DISTINCT s.metric_type, r.season, s.game_id, s.team, r.margin
  FROM shares s JOIN results r ON s.game_id = r.game_id AND s.team = r.team WHERE r.margin IS NOT NULL
),
grid AS (
  SELECT g.metric_type, g.season, c.category, g.margin, coalesce(s.rate, 0) AS share
  FROM games g
  JOIN (SELECT DISTINCT g.metric_type, g.season, s.category FROM games g
        JOIN shares s ON s.metric_type = g.metric_type AND s.game_id = g.game_id AND s.team = g.team) c
    ON g.metric_type = c.metric_type AND g.season = c.season
  LEFT JOIN shares s ON s.metric_type = g.metric_type AND s.game_id = g.game_id AND s.team = g.team
    AND s.category IS NOT DISTINCT FROM c.category
)
SELECT metric_type, season, category, count(*) AS team_games,
       CASE WHEN min(share) = max(share) OR min(margin) = max(margin) THEN NULL
            WHEN abs(corr(share, margin)) < 1e-9 THEN 0 ELSE corr(share, margin) END AS correlation,
       avg(share) FILTER (margin > 0) AS won_share, avg(share) FILTER (margin < 0) AS lost_share
FROM grid GROUP BY metric_type, season, category
