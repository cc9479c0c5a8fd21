-- Yards Gained: weekly category shares, counted row by row as the share is defined:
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
         CASE WHEN yards_gained < 0 THEN 'Loss of yards ' WHEN yards_gained = 0 THEN 'No Gain '
            WHEN yards_gained <= 3 THEN '1-3 yards ' WHEN yards_gained <= 8 THEN '4-8 yards '
            WHEN yards_gained <= 12 THEN '9-12 yards ' WHEN yards_gained <= 19 THEN '13-19 yards '
            WHEN yards_gained > 19 THEN '20+ yards ' END AS category,
         count(*) OVER (PARTITION BY seas, week, posteam) AS snaps
  FROM pbp_rows
  WHERE pass_flag + rush = 1 AND yards_gained IS NOT NULL
)
SELECT seas, team, opp, week, category, CAST(count(*) AS BIGINT) AS plays,
       count(*) / max(snaps) AS rate, 'Yards Gained' AS metric_type
FROM eligible
GROUP BY seas, team, opp, week, category
