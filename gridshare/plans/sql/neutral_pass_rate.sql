-- Early-down neutral-state pass rate.
WITH pbp_rows AS (
  SELECT season AS seas, week, posteam, defteam, down, ydstogo, yardline_100, wp,
         "pass" AS pass_flag, rush, air_yards, yards_gained, run_location, run_gap, sack,
         interception, complete_pass, incomplete_pass, qb_scramble, no_huddle
  FROM pbp
  WHERE epa IS NOT NULL AND down IS NOT NULL
)
SELECT seas AS season, week, posteam AS team, CAST(count(*) AS BIGINT) AS plays,
       avg(CASE WHEN pass_flag = 1 THEN 1.0 ELSE 0.0 END) AS pass_rate
FROM pbp_rows WHERE pass_flag + rush = 1 AND down IN (1, 2) AND wp >= 0.2 AND wp < 0.8
GROUP BY ALL
