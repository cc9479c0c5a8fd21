-- Display order of the Air Yards report categories (ordinal levels).
WITH shares AS (
  WITH pbp_rows AS (
    SELECT season AS seas, week, posteam, defteam, down, ydstogo, yardline_100, wp,
           "pass" AS pass_flag, rush, air_yards, yards_gained, run_location, run_gap, sack,
           interception, complete_pass, incomplete_pass, qb_scramble, no_huddle
    FROM pbp
    WHERE epa IS NOT NULL AND down IS NOT NULL
  ),
  eligible AS (
    SELECT seas, week, posteam AS team, defteam AS opp,
           CASE WHEN air_yards <= 0 THEN 'Behind LOS'
              WHEN air_yards >= 1 AND air_yards <= 5 THEN '1-5'
              WHEN air_yards >= 6 AND air_yards <= 10 THEN '6-10'
              WHEN air_yards >= 11 AND air_yards <= 15 THEN '11-15'
              WHEN air_yards >= 16 AND air_yards <= 20 THEN '16-20'
              WHEN air_yards >= 21 THEN '21+' END AS category,
           count(*) OVER (PARTITION BY seas, week, posteam) AS snaps
    FROM pbp_rows
    WHERE pass_flag = 1 AND air_yards IS NOT NULL
  )
  SELECT seas, team, opp, week, category, CAST(count(*) AS BIGINT) AS plays,
         count(*) / max(snaps) AS rate, 'Air Yards' AS metric_type
  FROM eligible
  GROUP BY seas, team, opp, week, category
),
report_rows AS (
  SELECT * FROM shares WHERE week BETWEEN 1 AND 18 AND team IS NOT NULL
),
per_category AS (
  SELECT metric_type, seas, team, category,
         CAST(sum(CAST(rate AS DECIMAL(18,12))) AS DOUBLE) / count(rate) AS avg_rate,
         CAST(sum(CAST(rate AS DECIMAL(18,12))) AS DOUBLE) AS total_rate
  FROM report_rows GROUP BY metric_type, seas, team, category
)
SELECT metric_type, seas, team, category, avg_rate, total_rate,
       CAST(dense_rank() OVER (PARTITION BY metric_type, seas, team
            ORDER BY category IS NULL, CASE category WHEN '21+' THEN 1 WHEN '16-20' THEN 2 WHEN '11-15' THEN 3 WHEN '6-10' THEN 4
                             WHEN '1-5' THEN 5 WHEN 'Behind LOS' THEN 6 END, category) AS INTEGER) AS category_rank,
       CAST(dense_rank() OVER (PARTITION BY metric_type, seas, team
            ORDER BY category IS NULL, avg_rate, category) AS INTEGER) AS mean_rank
FROM per_category
