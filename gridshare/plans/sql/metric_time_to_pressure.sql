-- Time to Pressure: weekly category shares, counted row by row as the share is defined:
-- every eligible row carries the size of its (season, week, off_team) group.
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
),
eligible AS (
  SELECT seas, week, off_team AS team, def_team AS opp,
         CASE WHEN ttpr < 1.5 THEN 'Less than 1.5s' WHEN ttpr <= 2 THEN '1.5s-2.0s'
            WHEN ttpr <= 2.5 THEN '2.1s-2.5s' WHEN ttpr <= 3 THEN '2.5s-3s'
            WHEN ttpr <= 4 THEN '3.1s-4s' WHEN ttpr > 4 THEN 'Longer than 4s' END AS category,
         count(*) OVER (PARTITION BY seas, week, off_team) AS snaps
  FROM feed_rows
  WHERE ttpr IS NOT NULL AND NOT isnan(ttpr)
)
SELECT seas, team, opp, week, category, CAST(count(*) AS BIGINT) AS plays,
       count(*) / max(snaps) AS rate, 'Time to Pressure' AS metric_type
FROM eligible
GROUP BY seas, team, opp, week, category
