-- Eligible rows of every weekly denominator group, all 21 metrics.
WITH pbp_rows AS (
  SELECT season AS seas, week, posteam, defteam, down, ydstogo, yardline_100, wp,
         "pass" AS pass_flag, rush, air_yards, yards_gained, run_location, run_gap, sack,
         interception, complete_pass, incomplete_pass, qb_scramble, no_huddle
  FROM pbp
  WHERE epa IS NOT NULL AND down IS NOT NULL
),
recoded AS (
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
SELECT 'Run Concepts' AS metric_type, seas, week, off_team AS side_team, CAST(count(*) AS BIGINT) AS snaps
FROM feed_rows WHERE concept IS NOT NULL AND concept <> '' AND concept <> 'Kneel'
GROUP BY seas, week, off_team
UNION ALL
SELECT 'Shell Coverages' AS metric_type, seas, week, off_team AS side_team, CAST(count(*) AS BIGINT) AS snaps
FROM feed_rows WHERE shell IS NOT NULL AND shell <> ''
GROUP BY seas, week, off_team
UNION ALL
SELECT 'Air Yards' AS metric_type, seas, week, posteam AS side_team, CAST(count(*) AS BIGINT) AS snaps
FROM pbp_rows WHERE pass_flag = 1 AND air_yards IS NOT NULL
GROUP BY seas, week, posteam
UNION ALL
SELECT 'Targeted Routes' AS metric_type, seas, week, off_team AS side_team, CAST(count(*) AS BIGINT) AS snaps
FROM feed_rows WHERE rte IS NOT NULL AND rte <> ''
GROUP BY seas, week, off_team
UNION ALL
SELECT 'Time to Pass' AS metric_type, seas, week, off_team AS side_team, CAST(count(*) AS BIGINT) AS snaps
FROM feed_rows WHERE ttp IS NOT NULL AND NOT isnan(ttp)
GROUP BY seas, week, off_team
UNION ALL
SELECT 'Time to Pressure' AS metric_type, seas, week, off_team AS side_team, CAST(count(*) AS BIGINT) AS snaps
FROM feed_rows WHERE ttpr IS NOT NULL AND NOT isnan(ttpr)
GROUP BY seas, week, off_team
UNION ALL
SELECT 'Downs' AS metric_type, seas, week, posteam AS side_team, CAST(count(*) AS BIGINT) AS snaps
FROM pbp_rows WHERE pass_flag + rush = 1
GROUP BY seas, week, posteam
UNION ALL
SELECT 'Yards to Go' AS metric_type, seas, week, posteam AS side_team, CAST(count(*) AS BIGINT) AS snaps
FROM pbp_rows WHERE pass_flag + rush = 1
GROUP BY seas, week, posteam
UNION ALL
SELECT 'Run Gap' AS metric_type, seas, week, posteam AS side_team, CAST(count(*) AS BIGINT) AS snaps
FROM pbp_rows WHERE rush = 1
GROUP BY seas, week, posteam
UNION ALL
SELECT 'Play Action' AS metric_type, seas, week, off_team AS side_team, CAST(count(*) AS BIGINT) AS snaps
FROM feed_rows WHERE snap_type = 'PASS'
GROUP BY seas, week, off_team
UNION ALL
SELECT 'Pressure Allowed' AS metric_type, seas, week, off_team AS side_team, CAST(count(*) AS BIGINT) AS snaps
FROM feed_rows WHERE snap_type = 'PASS'
GROUP BY seas, week, off_team
UNION ALL
SELECT 'Pass Rushers' AS metric_type, seas, week, def_team AS side_team, CAST(count(*) AS BIGINT) AS snaps
FROM feed_rows WHERE snap_type = 'PASS'
GROUP BY seas, week, def_team
UNION ALL
SELECT 'Men in Box' AS metric_type, seas, week, def_team AS side_team, CAST(count(*) AS BIGINT) AS snaps
FROM feed_rows WHERE snap_type IN ('PASS', 'RUSH')
GROUP BY seas, week, def_team
UNION ALL
SELECT 'QB Position' AS metric_type, seas, week, off_team AS side_team, CAST(count(*) AS BIGINT) AS snaps
FROM feed_rows WHERE snap_type IN ('PASS', 'RUSH') AND qb_pos IS NOT NULL AND qb_pos <> ''
GROUP BY seas, week, off_team
UNION ALL
SELECT 'Win Probability' AS metric_type, seas, week, posteam AS side_team, CAST(count(*) AS BIGINT) AS snaps
FROM pbp_rows WHERE pass_flag + rush = 1
GROUP BY seas, week, posteam
UNION ALL
SELECT 'Yards Gained' AS metric_type, seas, week, posteam AS side_team, CAST(count(*) AS BIGINT) AS snaps
FROM pbp_rows WHERE pass_flag + rush = 1 AND yards_gained IS NOT NULL
GROUP BY seas, week, posteam
UNION ALL
SELECT 'Field Position' AS metric_type, seas, week, posteam AS side_team, CAST(count(*) AS BIGINT) AS snaps
FROM pbp_rows WHERE pass_flag + rush = 1 AND yardline_100 IS NOT NULL
GROUP BY seas, week, posteam
UNION ALL
SELECT 'Run vs Pass' AS metric_type, seas, week, posteam AS side_team, CAST(count(*) AS BIGINT) AS snaps
FROM pbp_rows WHERE pass_flag + rush = 1 AND yardline_100 IS NOT NULL
GROUP BY seas, week, posteam
UNION ALL
SELECT 'Dropback Result' AS metric_type, seas, week, posteam AS side_team, CAST(count(*) AS BIGINT) AS snaps
FROM pbp_rows WHERE pass_flag = 1
GROUP BY seas, week, posteam
UNION ALL
SELECT 'No Huddle' AS metric_type, seas, week, posteam AS side_team, CAST(count(*) AS BIGINT) AS snaps
FROM pbp_rows WHERE pass_flag + rush = 1
GROUP BY seas, week, posteam
UNION ALL
SELECT 'Distance to Sticks' AS metric_type, seas, week, posteam AS side_team, CAST(count(*) AS BIGINT) AS snaps
FROM pbp_rows WHERE pass_flag + rush = 1
GROUP BY seas, week, posteam
