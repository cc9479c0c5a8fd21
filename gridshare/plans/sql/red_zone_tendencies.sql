-- Red-zone run share and EPA.
WITH pbp_rows AS (
  SELECT season AS seas, week, posteam, defteam, game_id, home_team, away_team, epa, down, ydstogo, yardline_100, wp,
         "pass" AS pass_flag, rush, air_yards, yards_gained, run_location, run_gap, sack,
         interception, complete_pass, incomplete_pass, qb_scramble, no_huddle
  FROM pbp
  WHERE epa IS NOT NULL AND down IS NOT NULL
)
SELECT seas AS season, posteam AS team, CAST(count(*) AS BIGINT) AS plays,
       avg(CASE WHEN rush = 1 THEN 1.0 ELSE 0.0 END) AS run_share, CAST(sum(CAST(epa AS DECIMAL(38,18))) AS DOUBLE) / count(epa) AS mean_epa
FROM pbp_rows WHERE pass_flag + rush = 1 AND yardline_100 <= 20
GROUP BY ALL
