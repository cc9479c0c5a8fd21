-- Pass rate by down and distance bucket.
WITH pbp_rows AS (
  SELECT season AS seas, week, posteam, defteam, down, ydstogo, yardline_100, wp,
         "pass" AS pass_flag, rush, air_yards, yards_gained, run_location, run_gap, sack,
         interception, complete_pass, incomplete_pass, qb_scramble, no_huddle
  FROM pbp
  WHERE epa IS NOT NULL AND down IS NOT NULL
)
SELECT seas AS season, posteam AS team, down,
       CASE WHEN ydstogo <= 3 THEN '1-3 yards' WHEN ydstogo BETWEEN 4 AND 7 THEN '4-7 yards'
            WHEN ydstogo BETWEEN 8 AND 10 THEN '8-10 yards' WHEN ydstogo >= 11 THEN '11+ yards' END AS bucket,
       CAST(count(*) AS BIGINT) AS plays, avg(CASE WHEN pass_flag = 1 THEN 1.0 ELSE 0.0 END) AS pass_rate
FROM pbp_rows WHERE pass_flag + rush = 1
GROUP BY ALL
