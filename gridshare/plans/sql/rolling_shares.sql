-- Trailing four-week category shares.
WITH shares AS (
  {build_share_tables}
),
weekly AS (SELECT metric_type, seas, team, week, category, sum(plays) AS plays
           FROM shares WHERE team IS NOT NULL GROUP BY ALL),
anchors AS (SELECT DISTINCT metric_type, seas, team, week FROM weekly),
win AS (
  SELECT a.metric_type, a.seas, a.team, a.week, w.category, w.plays, w.week AS src_week
  FROM anchors a JOIN weekly w ON w.metric_type = a.metric_type AND w.seas IS NOT DISTINCT FROM a.seas
   AND w.team = a.team AND w.week BETWEEN a.week - 3 AND a.week
)
SELECT metric_type, seas, team, week, category, CAST(sum(plays) AS BIGINT) AS plays4,
       CAST(max(total4) AS BIGINT) AS total4, sum(plays) / max(total4) AS share4, CAST(max(weeks4) AS INTEGER) AS weeks4
FROM (SELECT *, sum(plays) OVER (PARTITION BY metric_type, seas, team, week) AS total4,
             count(DISTINCT src_week) OVER (PARTITION BY metric_type, seas, team, week) AS weeks4 FROM win)
GROUP BY metric_type, seas, team, week, category
