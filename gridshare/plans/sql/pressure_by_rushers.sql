-- Pressure rate by pass rushers.
WITH recoded AS (
  SELECT gid, pid,
         CASE "off" WHEN 'ARZ' THEN 'ARI' WHEN 'BLT' THEN 'BAL' WHEN 'CLV' THEN 'CLE'
                    WHEN 'HST' THEN 'HOU' ELSE "off" END AS off_team,
         CASE "def" WHEN 'ARZ' THEN 'ARI' WHEN 'BLT' THEN 'BAL' WHEN 'CLV' THEN 'CLE'
                    WHEN 'HST' THEN 'HOU' ELSE "def" END AS def_team,
         "type" AS snap_type, concept, shell, rte, ttp, ttpr, pap, qbp, pru, box, qb_pos
  FROM charts
),
feed_rows AS (
  SELECT r.*, g.seas, g.week
  FROM recoded r
  LEFT JOIN plays p ON r.gid IS NOT DISTINCT FROM p.gid AND r.pid IS NOT DISTINCT FROM p.pid
  LEFT JOIN games g ON r.gid IS NOT DISTINCT FROM g.gid
  WHERE r.off_team IS NOT NULL AND r.def_team IS NOT NULL
)
SELECT seas, def_team AS team,
       CASE WHEN pru <= 3 THEN '3 or Fewer' WHEN pru = 4 THEN '4' WHEN pru = 5 THEN '5'
            WHEN pru = 6 THEN '6' WHEN pru >= 7 THEN '7 or More' END AS rushers,
       CAST(count(*) AS BIGINT) AS plays, avg(CASE WHEN qbp = 1 THEN 1.0 ELSE 0.0 END) AS pressure_rate
FROM feed_rows WHERE snap_type = 'PASS'
GROUP BY ALL
