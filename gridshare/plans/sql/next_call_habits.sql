-- Every play next to the one before it, and the pass rate of its own situation.
WITH plays AS (
  SELECT season, game_id, play_id, posteam AS team, "pass", rush, down,
         CASE WHEN ydstogo <= 3 THEN 'short' WHEN ydstogo <= 7 THEN 'medium' WHEN ydstogo <= 10 THEN 'usual'
              WHEN ydstogo > 10 THEN 'long' END AS distance,
         CASE WHEN yards_gained < 0 THEN 'Loss of yards ' WHEN yards_gained = 0 THEN 'No Gain '
              WHEN yards_gained <= 3 THEN '1-3 yards ' WHEN yards_gained <= 8 THEN '4-8 yards '
              WHEN yards_gained <= 12 THEN '9-12 yards ' WHEN yards_gained <= 19 THEN '13-19 yards '
              WHEN yards_gained > 19 THEN '20+ yards ' END AS gain
  FROM ({upsert_pbp_corrections}) WHERE epa IS NOT NULL AND down IS NOT NULL AND "pass" + rush = 1
),
situations AS (
  SELECT *, avg(CASE WHEN "pass" = 1 THEN 1.0 ELSE 0.0 END) OVER (PARTITION BY season, team, down, distance) AS usual FROM plays
),
pairs AS (
  SELECT b.*, CASE WHEN a.rush = 1 THEN 'Designed Run' ELSE 'Dropback' END AS last_call, a.gain AS last_gain
  FROM situations b ASOF JOIN plays a ON a.game_id = b.game_id AND a.play_id < b.play_id
  WHERE a.team = b.team
)
SELECT season, team, last_call, last_gain, count(*) AS plays, avg(CASE WHEN "pass" = 1 THEN 1.0 ELSE 0.0 END) AS pass_rate,
       avg(usual) AS expected_rate
FROM pairs GROUP BY ALL
