-- Weeks 1-18 without a regular-season game, for every season and team.
WITH seasons AS (SELECT DISTINCT season FROM schedule),
grid AS (
  SELECT s.season, t.team_abbr AS team, CAST(w.week AS INTEGER) AS week
  FROM seasons s CROSS JOIN teams t CROSS JOIN range(1, 19) AS w(week)
),
busy AS (
  SELECT season, week, home_team AS team FROM schedule WHERE game_type = 'REG'
  UNION
  SELECT season, week, away_team AS team FROM schedule WHERE game_type = 'REG'
)
SELECT g.season, g.team, g.week
FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM busy b WHERE b.season = g.season AND b.team = g.team AND b.week = g.week)
