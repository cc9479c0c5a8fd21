-- Dropback Result: weekly category shares, counted row by row as the share is defined:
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
         CASE WHEN sack = 1 THEN 'Sack' WHEN interception = 1 THEN 'Interception'
            WHEN complete_pass = 1 THEN 'Complete Pass' WHEN incomplete_pass = 1 THEN 'Incomplete Pass'
            WHEN qb_scramble = 1 THEN 'QB Scramble' ELSE 'Other' END AS category,
         count(*) OVER (PARTITION BY seas, week, posteam) AS snaps
  FROM pbp_rows
  WHERE pass_flag = 1
)
SELECT seas, team, opp, week, category, CAST(count(*) AS BIGINT) AS plays,
       count(*) / max(snaps) AS rate, 'Dropback Result' AS metric_type
FROM eligible
GROUP BY seas, team, opp, week, category
