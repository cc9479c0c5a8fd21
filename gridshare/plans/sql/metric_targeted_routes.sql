-- Targeted Routes: weekly category shares, counted row by row as the share is defined:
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
         CASE rte WHEN '0 - Screen' THEN 'Screen' WHEN '1 - Slant' THEN 'Slant'
            WHEN '2 - Quick Out' THEN 'Quick Out' WHEN '3 - Hitch/Curl' THEN 'Hitch/Curl'
            WHEN '4 - Deep Out' THEN 'Deep Out' WHEN '5 - In/Dig' THEN 'In/Dig'
            WHEN '6 - Corner' THEN 'Corner' WHEN '7 - Post' THEN 'Post'
            WHEN '8 - Shallow Cross/Drag' THEN 'Shallow Cross' WHEN '9 - Go' THEN 'Go'
            WHEN '10 - Swing' THEN 'Swing' WHEN '11 - Texas/Angle' THEN 'Texas/Angle'
            WHEN '12 - Wheel' THEN 'Wheel' END AS category,
         count(*) OVER (PARTITION BY seas, week, off_team) AS snaps
  FROM feed_rows
  WHERE rte IS NOT NULL AND rte <> ''
)
SELECT seas, team, opp, week, category, CAST(count(*) AS BIGINT) AS plays,
       count(*) / max(snaps) AS rate, 'Targeted Routes' AS metric_type
FROM eligible
GROUP BY seas, team, opp, week, category
