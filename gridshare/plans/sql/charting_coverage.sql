-- Every game that any source knows, looked up in each of them.
WITH current AS (
  SELECT * FROM pbp QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY updated_at DESC) = 1
),
charted AS (
  SELECT l.game_id, count(*) FILTER (c."type" IN ('PASS', 'RUSH')) AS n
  FROM (SELECT gid, pid, "type" FROM charts WHERE pid IS NOT NULL AND "type" IN ('PASS', 'RUSH') GROUP BY gid, pid, "type"
          QUALIFY row_number() OVER (PARTITION BY gid, pid) = 1
        UNION ALL SELECT gid, pid, "type" FROM (SELECT DISTINCT * FROM charts WHERE pid IS NULL)
        UNION ALL SELECT DISTINCT gid, NULL, NULL FROM charts) c
  JOIN game_links l ON c.gid = l.gid WHERE l.game_id IS NOT NULL GROUP BY l.game_id
),
games AS (
  SELECT game_id FROM pbp UNION SELECT game_id FROM schedule WHERE home_score IS NOT NULL AND away_score IS NOT NULL
  UNION SELECT game_id FROM charted
),
logged AS (
  SELECT game_id, min(season) AS season, min(week) AS week, count(*) FILTER ("pass" + rush = 1) AS n FROM current GROUP BY game_id
)
SELECT g.game_id, coalesce(s.season, p.season) AS season, coalesce(s.week, p.week) AS week,
       coalesce(p.n, 0) AS logged_plays, coalesce(c.n, 0) AS charted_plays,
       CASE WHEN coalesce(p.n, 0) > 0 THEN least(coalesce(c.n, 0) / p.n, 1.0) END AS coverage,
       c.game_id IS NULL AS missing_charts, p.game_id IS NULL AS missing_pbp,
       g.game_id NOT IN (SELECT game_id FROM game_links WHERE game_id IS NOT NULL) AS missing_link
FROM games g LEFT JOIN schedule s USING (game_id) LEFT JOIN logged p USING (game_id) LEFT JOIN charted c USING (game_id)
WHERE g.game_id IS NOT NULL
