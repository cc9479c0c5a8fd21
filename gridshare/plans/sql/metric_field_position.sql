-- Field Position: weekly category shares, counted row by row as the share is defined:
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
         CASE WHEN yardline_100 <= 20 THEN 'Red Zone'
            WHEN yardline_100 <= 40 THEN 'Opponent 21-40 yard line'
            WHEN yardline_100 <= 60 THEN 'Middle of the Field (40-60)'
            WHEN yardline_100 <= 80 THEN 'Own 21-40 yard line'
            WHEN yardline_100 > 80 THEN 'Own Red Zone (1-20 yard line)' END AS category,
         count(*) OVER (PARTITION BY seas, week, posteam) AS snaps
  FROM pbp_rows
  WHERE pass_flag + rush = 1 AND yardline_100 IS NOT NULL
)
SELECT seas, team, opp, week, category, CAST(count(*) AS BIGINT) AS plays,
       count(*) / max(snaps) AS rate, 'Field Position' AS metric_type
FROM eligible
GROUP BY seas, team, opp, week, category
