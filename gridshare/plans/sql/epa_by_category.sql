-- Mean EPA per category of the pbp metrics.
WITH pbp_rows AS (
  SELECT season AS seas, week, posteam, defteam, game_id, home_team, away_team, epa, down, ydstogo, yardline_100, wp,
         "pass" AS pass_flag, rush, air_yards, yards_gained, run_location, run_gap, sack,
         interception, complete_pass, incomplete_pass, qb_scramble, no_huddle
  FROM pbp
  WHERE epa IS NOT NULL AND down IS NOT NULL
),
rows AS (
  SELECT 'Air Yards' AS metric_type, seas, week, posteam AS team, epa, CASE WHEN air_yards <= 0 THEN 'Behind LOS'
              WHEN air_yards >= 1 AND air_yards <= 5 THEN '1-5'
              WHEN air_yards >= 6 AND air_yards <= 10 THEN '6-10'
              WHEN air_yards >= 11 AND air_yards <= 15 THEN '11-15'
              WHEN air_yards >= 16 AND air_yards <= 20 THEN '16-20'
              WHEN air_yards >= 21 THEN '21+' END AS category FROM pbp_rows WHERE pass_flag = 1 AND air_yards IS NOT NULL
  UNION ALL
  SELECT 'Downs' AS metric_type, seas, week, posteam AS team, epa, CASE down WHEN 1 THEN '1st' WHEN 2 THEN '2nd' WHEN 3 THEN '3rd' WHEN 4 THEN '4th' END AS category FROM pbp_rows WHERE pass_flag + rush = 1
  UNION ALL
  SELECT 'Yards to Go' AS metric_type, seas, week, posteam AS team, epa, CASE WHEN ydstogo <= 3 THEN '1-3 yards' WHEN ydstogo BETWEEN 4 AND 7 THEN '4-7 yards'
              WHEN ydstogo BETWEEN 8 AND 10 THEN '8-10 yards' WHEN ydstogo >= 11 THEN '11+ yards' END AS category FROM pbp_rows WHERE pass_flag + rush = 1
  UNION ALL
  SELECT 'Run Gap' AS metric_type, seas, week, posteam AS team, epa, CASE WHEN run_location = 'left' AND run_gap = 'end' THEN 'Left End'
              WHEN run_location = 'left' AND run_gap = 'tackle' THEN 'Left Tackle'
              WHEN run_location = 'left' AND run_gap = 'guard' THEN 'Left Guard'
              WHEN run_location = 'right' AND run_gap = 'end' THEN 'Right End'
              WHEN run_location = 'right' AND run_gap = 'tackle' THEN 'Right Tackle'
              WHEN run_location = 'right' AND run_gap = 'guard' THEN 'Right Guard'
              ELSE 'Middle' END AS category FROM pbp_rows WHERE rush = 1
  UNION ALL
  SELECT 'Win Probability' AS metric_type, seas, week, posteam AS team, epa, CASE WHEN wp < 0.2 THEN 'Less than 20%' WHEN wp < 0.4 THEN '20%-40%'
              WHEN wp < 0.6 THEN '40%-60%' WHEN wp < 0.8 THEN '60%-80%'
              WHEN wp >= 0.8 THEN 'More than 80%' END AS category FROM pbp_rows WHERE pass_flag + rush = 1
  UNION ALL
  SELECT 'Yards Gained' AS metric_type, seas, week, posteam AS team, epa, CASE WHEN yards_gained < 0 THEN 'Loss of yards ' WHEN yards_gained = 0 THEN 'No Gain '
              WHEN yards_gained <= 3 THEN '1-3 yards ' WHEN yards_gained <= 8 THEN '4-8 yards '
              WHEN yards_gained <= 12 THEN '9-12 yards ' WHEN yards_gained <= 19 THEN '13-19 yards '
              WHEN yards_gained > 19 THEN '20+ yards ' END AS category FROM pbp_rows WHERE pass_flag + rush = 1 AND yards_gained IS NOT NULL
  UNION ALL
  SELECT 'Field Position' AS metric_type, seas, week, posteam AS team, epa, CASE WHEN yardline_100 <= 20 THEN 'Red Zone'
              WHEN yardline_100 <= 40 THEN 'Opponent 21-40 yard line'
              WHEN yardline_100 <= 60 THEN 'Middle of the Field (40-60)'
              WHEN yardline_100 <= 80 THEN 'Own 21-40 yard line'
              WHEN yardline_100 > 80 THEN 'Own Red Zone (1-20 yard line)' END AS category FROM pbp_rows WHERE pass_flag + rush = 1 AND yardline_100 IS NOT NULL
  UNION ALL
  SELECT 'Run vs Pass' AS metric_type, seas, week, posteam AS team, epa, CASE WHEN rush = 1 THEN 'Designed Run' WHEN pass_flag = 1 THEN 'Dropback' END AS category FROM pbp_rows WHERE pass_flag + rush = 1 AND yardline_100 IS NOT NULL
  UNION ALL
  SELECT 'Dropback Result' AS metric_type, seas, week, posteam AS team, epa, CASE WHEN sack = 1 THEN 'Sack' WHEN interception = 1 THEN 'Interception'
              WHEN complete_pass = 1 THEN 'Complete Pass' WHEN incomplete_pass = 1 THEN 'Incomplete Pass'
              WHEN qb_scramble = 1 THEN 'QB Scramble' ELSE 'Other' END AS category FROM pbp_rows WHERE pass_flag = 1
  UNION ALL
  SELECT 'No Huddle' AS metric_type, seas, week, posteam AS team, epa, CASE WHEN no_huddle = 1 THEN 'Yes' WHEN no_huddle = 0 THEN 'No' END AS category FROM pbp_rows WHERE pass_flag + rush = 1
)
SELECT metric_type, seas AS season, team, category, CAST(count(*) AS BIGINT) AS plays, CAST(sum(CAST(epa AS DECIMAL(38,18))) AS DOUBLE) / count(epa) AS mean_epa
FROM rows GROUP BY metric_type, seas, team, category
