-- Distance to Sticks: weekly category shares, counted row by row as the share is defined:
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
         CASE WHEN ydstogo >= 11 THEN '11+ yards to go' WHEN ydstogo = 10 THEN '10 yards to go'
            WHEN ydstogo BETWEEN 7 AND 9 THEN '6-9 yards to go'
            WHEN ydstogo BETWEEN 4 AND 6 THEN '4-6 yards to go'
            WHEN ydstogo <= 3 THEN '1-3 yards to go' END AS category,
         count(*) OVER (PARTITION BY seas, week, posteam) AS snaps
  FROM pbp_rows
  WHERE pass_flag + rush = 1
)
SELECT seas, team, opp, week, category, CAST(count(*) AS BIGINT) AS plays,
       count(*) / max(snaps) AS rate, 'Distance to Sticks' AS metric_type
FROM eligible
GROUP BY seas, team, opp, week, category
