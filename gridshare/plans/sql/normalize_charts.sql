-- Charts with league team codes and a flag for known teams.
WITH recoded AS (
  SELECT gid, pid, CASE "off" WHEN 'ARZ' THEN 'ARI' WHEN 'BLT' THEN 'BAL' WHEN 'CLV' THEN 'CLE' WHEN 'HST' THEN 'HOU' ELSE "off" END AS "off", CASE "def" WHEN 'ARZ' THEN 'ARI' WHEN 'BLT' THEN 'BAL' WHEN 'CLV' THEN 'CLE' WHEN 'HST' THEN 'HOU' ELSE "def" END AS "def", "type", concept, shell, rte,
         ttp, ttpr, pap, qbp, pru, box, qb_pos, charted_at
  FROM charts
)
SELECT r.*, ("off" IN (SELECT team_abbr FROM teams) AND "def" IN (SELECT team_abbr FROM teams)) IS TRUE AS valid
FROM recoded r
