-- Weekly category shares ranked among the week's teams.
WITH shares AS (
  {build_share_tables}
),
weekly AS (
  SELECT metric_type, seas, team, week, category, sum(plays) AS plays
  FROM shares WHERE team IS NOT NULL GROUP BY ALL
),
shared AS (
  SELECT *, plays / sum(plays) OVER (PARTITION BY metric_type, seas, team, week) AS share FROM weekly
),
teams AS (
  SELECT metric_type, seas, week, count(DISTINCT team) AS teams FROM weekly GROUP BY ALL
)
SELECT s.metric_type, s.seas, s.week, s.category, s.team, s.share,
       CAST(1 + (SELECT count(*) FROM shared o WHERE o.metric_type = s.metric_type
                 AND o.seas IS NOT DISTINCT FROM s.seas AND o.week IS NOT DISTINCT FROM s.week
                 AND o.category IS NOT DISTINCT FROM s.category AND o.share > s.share) AS INTEGER) AS rank,
       CAST(t.teams AS BIGINT) AS teams
FROM shared s JOIN teams t ON t.metric_type = s.metric_type AND t.seas IS NOT DISTINCT FROM s.seas
     AND t.week IS NOT DISTINCT FROM s.week
