-- Weekly share change against the previous week with data.
WITH shares AS (
  {build_share_tables}
),
weekly AS (SELECT metric_type, seas, team, week, category, sum(plays) AS plays
           FROM shares WHERE team IS NOT NULL GROUP BY ALL),
shared AS (SELECT *, plays / sum(plays) OVER (PARTITION BY metric_type, seas, team, week) AS share FROM weekly),
weeks AS (SELECT DISTINCT metric_type, seas, team, week FROM weekly),
prev AS (SELECT a.metric_type, a.seas, a.team, a.week,
                (SELECT max(b.week) FROM weeks b WHERE b.metric_type = a.metric_type AND b.seas IS NOT DISTINCT FROM a.seas
                 AND b.team = a.team AND b.week < a.week) AS prev_week FROM weeks a)
SELECT s.metric_type, s.seas, s.team, s.week, s.category, s.share, p.prev_week, q.share AS prev_share,
       s.share - q.share AS change
FROM shared s JOIN prev p ON p.metric_type = s.metric_type AND p.seas IS NOT DISTINCT FROM s.seas AND p.team = s.team AND p.week = s.week
LEFT JOIN shared q ON q.metric_type = s.metric_type AND q.seas IS NOT DISTINCT FROM s.seas AND q.team = s.team
     AND q.week = p.prev_week AND q.category IS NOT DISTINCT FROM s.category
