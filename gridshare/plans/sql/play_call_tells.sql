-- Each sign's counts over all plays next to those over passes alone.
WITH all_plays AS (
  SELECT * FROM ({metric_downs}) UNION ALL SELECT * FROM ({metric_yards_to_go}) UNION ALL SELECT * FROM ({metric_win_probability})
  UNION ALL SELECT * FROM ({metric_field_position}) UNION ALL SELECT * FROM ({metric_no_huddle}) UNION ALL SELECT * FROM ({metric_qb_position})
),
passes AS (
  WITH pbp AS (SELECT * FROM main.pbp WHERE "pass" = 1), charts AS (SELECT * FROM main.charts WHERE "type" = 'PASS')
  SELECT * FROM ({metric_downs}) UNION ALL SELECT * FROM ({metric_yards_to_go}) UNION ALL SELECT * FROM ({metric_win_probability})
  UNION ALL SELECT * FROM ({metric_field_position}) UNION ALL SELECT * FROM ({metric_no_huddle}) UNION ALL SELECT * FROM ({metric_qb_position})
),
counts AS (
  SELECT metric_type AS sign, seas, team, category, sum(plays * is_all) AS n, sum(plays * (1 - is_all)) AS p
  FROM (SELECT *, 1 AS is_all FROM all_plays UNION ALL SELECT *, 0 AS is_all FROM passes) GROUP BY ALL
)
SELECT sign, seas, team, sum(n)::BIGINT AS plays, sum(p) / sum(n) AS pass_rate, greatest(sum(p), sum(n - p)) / sum(n) AS blind_rate,
       sum(greatest(p, n - p)) / sum(n) AS told_rate, (sum(greatest(p, n - p)) - greatest(sum(p), sum(n - p))) / sum(n) AS gain
FROM counts GROUP BY sign, seas, team
