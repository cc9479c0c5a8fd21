-- Run Gap: weekly category shares, counted row by row as the share is defined:
-- every eligible row carries the size of its (season, week, posteam) group.
WITH pbp_rows AS (
  SELECT season AS seas, week, posteam, defteam, down, ydstogo, yardline_100, wp,
         "pass" AS pass_flag, rush, air_yards, yards_gained, run_location, run_gap, sack,
         interception, complete_pass, incomplete_pass, qb_scramble, no_huddle
  FROM pbp
  WHERE epa IS NOT NULL AND down IS NOT NULL
),
eligible AS (
  SELECT seas, week, posteam AS team, defteam AS opp,
         CASE WHEN run_location = 'left' AND run_gap = 'end' THEN 'Left End'
            WHEN run_location = 'left' AND run_gap = 'tackle' THEN 'Left Tackle'
            WHEN run_location = 'left' AND run_gap = 'guard' THEN 'Left Guard'
            WHEN run_location = 'right' AND run_gap = 'end' THEN 'Right End'
            WHEN run_location = 'right' AND run_gap = 'tackle' THEN 'Right Tackle'
            WHEN run_location = 'right' AND run_gap = 'guard' THEN 'Right Guard'
            ELSE 'Middle' END AS category,
         count(*) OVER (PARTITION BY seas, week, posteam) AS snaps
  FROM pbp_rows
  WHERE rush = 1
)
SELECT seas, team, opp, week, category, CAST(count(*) AS BIGINT) AS plays,
       count(*) / max(snaps) AS rate, 'Run Gap' AS metric_type
FROM eligible
GROUP BY seas, team, opp, week, category
