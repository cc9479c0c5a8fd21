-- Men in Box: weekly category shares, counted row by row as the share is defined:
-- every eligible row carries the size of its (season, week, def_team) group.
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
  SELECT seas, week, def_team AS team, off_team AS opp,
         CASE WHEN box <= 5 THEN '5 or Fewer ' WHEN box = 6 THEN '6 ' WHEN box = 7 THEN '7 '
            WHEN box = 8 THEN '8 ' WHEN box >= 9 THEN '9 or More ' END AS category,
         count(*) OVER (PARTITION BY seas, week, def_team) AS snaps
  FROM feed_rows
  WHERE snap_type IN ('PASS', 'RUSH')
)
SELECT seas, team, opp, week, category, CAST(count(*) AS BIGINT) AS plays,
       count(*) / max(snaps) AS rate, 'Men in Box' AS metric_type
FROM eligible
GROUP BY seas, team, opp, week, category
