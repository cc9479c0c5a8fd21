-- Every split of a report's weeks in two, written out over all its categories.
WITH counts AS (
  SELECT metric_type, seas, team, week, category, sum(plays) AS n
  FROM ({build_share_tables}) WHERE seas IS NOT NULL AND team IS NOT NULL AND week IS NOT NULL
  GROUP BY ALL
),
splits AS (
  SELECT w.metric_type, w.seas, w.team, w.week AS split, c.category,
         sum(c.n) FILTER (c.week < w.week) AS a, sum(c.n) FILTER (c.week >= w.week) AS b
  FROM (SELECT DISTINCT metric_type, seas, team, week FROM counts) w
  JOIN counts c ON w.metric_type = c.metric_type AND w.seas = c.seas AND w.team = c.team
  GROUP BY ALL
),
sized AS (
  SELECT *, sum(a) OVER report AS all_a, sum(b) OVER report AS all_b FROM splits
  WINDOW report AS (PARTITION BY metric_type, seas, team, split)
),
strengths AS (
  SELECT metric_type, seas, team, split,
         2 * sum(coalesce(a * ln((a / all_a) / ((coalesce(a, 0) + coalesce(b, 0)) / (all_a + all_b))), 0)
                 + coalesce(b * ln((b / all_b) / ((coalesce(a, 0) + coalesce(b, 0)) / (all_a + all_b))), 0)) AS strength
  FROM sized WHERE all_a IS NOT NULL GROUP BY ALL
),
best AS (
  SELECT metric_type, seas, team, min(split) AS split, arg_min(strength, split) AS strength
  FROM (SELECT *, max(strength) OVER (PARTITION BY metric_type, seas, team) AS most FROM strengths)
  WHERE strength >= most - 1e-6 GROUP BY ALL
)
SELECT s.metric_type, s.seas, s.team, s.category, s.split AS shift_week,
       CASE WHEN b.strength < 1e-6 THEN 0.0 ELSE b.strength END AS strength,
       coalesce(s.a, 0) / s.all_a AS share_before, coalesce(s.b, 0) / s.all_b AS share_after
FROM sized s JOIN best b ON s.metric_type = b.metric_type AND s.seas = b.seas AND s.team = b.team AND s.split = b.split
