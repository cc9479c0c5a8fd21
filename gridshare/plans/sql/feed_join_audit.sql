-- How each charted game's rows match feed plays and games.
WITH joined AS (
  SELECT c.gid, count(*) AS joined_rows
  FROM charts c
  LEFT JOIN plays p ON c.gid IS NOT DISTINCT FROM p.gid AND c.pid IS NOT DISTINCT FROM p.pid
  LEFT JOIN games g ON c.gid IS NOT DISTINCT FROM g.gid
  GROUP BY c.gid
),
chart_rows AS (
  SELECT c.gid, count(*) AS chart_rows,
         count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM plays p WHERE p.gid = c.gid
                                            AND p.pid IS NOT DISTINCT FROM c.pid)) AS unmatched_rows
  FROM charts c GROUP BY c.gid
),
repeated AS (
  SELECT gid, count(*) AS n FROM (SELECT gid, pid FROM plays GROUP BY gid, pid HAVING count(*) > 1) GROUP BY gid
),
listings AS (SELECT gid, count(*) AS n FROM games GROUP BY gid)
SELECT c.gid, CAST(c.chart_rows AS BIGINT) AS chart_rows, CAST(c.unmatched_rows AS BIGINT) AS unmatched_rows,
       CAST(coalesce(r.n, 0) AS BIGINT) AS repeated_play_keys, CAST(coalesce(l.n, 0) AS BIGINT) AS game_listings,
       CAST(j.joined_rows AS BIGINT) AS joined_rows
FROM chart_rows c JOIN joined j ON j.gid = c.gid
LEFT JOIN repeated r ON r.gid = c.gid LEFT JOIN listings l ON l.gid = c.gid
