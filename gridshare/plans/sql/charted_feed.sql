-- Charted snaps joined to feed plays and games, NULL keys matching.
SELECT c.gid, c.pid, CASE c."off" WHEN 'ARZ' THEN 'ARI' WHEN 'BLT' THEN 'BAL' WHEN 'CLV' THEN 'CLE' WHEN 'HST' THEN 'HOU' ELSE c."off" END AS "off", CASE c."def" WHEN 'ARZ' THEN 'ARI' WHEN 'BLT' THEN 'BAL' WHEN 'CLV' THEN 'CLE' WHEN 'HST' THEN 'HOU' ELSE c."def" END AS "def",
       c."type", c.concept, c.shell, c.rte, c.ttp, c.ttpr, c.pap, c.qbp, c.pru, c.box, c.qb_pos,
       p."off" AS off_y, p."def" AS def_y, p."type" AS type_y, g.seas, g.week
FROM charts c
LEFT JOIN plays p ON c.gid IS NOT DISTINCT FROM p.gid AND c.pid IS NOT DISTINCT FROM p.pid
LEFT JOIN games g ON c.gid IS NOT DISTINCT FROM g.gid
