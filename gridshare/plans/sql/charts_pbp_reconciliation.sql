-- Charted against logged runs and passes per team and week.
WITH games_d AS (SELECT DISTINCT gid, seas, week FROM games),
charted AS (
  SELECT g.seas AS season, g.week, CASE c."off" WHEN 'ARZ' THEN 'ARI' WHEN 'BLT' THEN 'BAL' WHEN 'CLV' THEN 'CLE' WHEN 'HST' THEN 'HOU' ELSE c."off" END AS team, count(*) AS n
  FROM charts c JOIN games_d g ON g.gid = c.gid
  WHERE c."type" IN ('PASS', 'RUSH') GROUP BY ALL
),
logged AS (
  SELECT season, week, posteam AS team, count(*) AS n
  FROM (SELECT * FROM pbp QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY updated_at DESC) = 1) WHERE "pass" + rush = 1 GROUP BY ALL
)
SELECT coalesce(c.season, l.season) AS season, coalesce(c.week, l.week) AS week, coalesce(c.team, l.team) AS team,
       CAST(coalesce(c.n, 0) AS BIGINT) AS charted_plays, CAST(coalesce(l.n, 0) AS BIGINT) AS pbp_plays,
       CAST(coalesce(c.n, 0) - coalesce(l.n, 0) AS BIGINT) AS gap
FROM (SELECT * FROM charted WHERE team IS NOT NULL) c
FULL JOIN (SELECT * FROM logged WHERE team IS NOT NULL) l
  ON c.season = l.season AND c.week = l.week AND c.team = l.team
