-- Titles and week extent of the Air Yards reports, weeks 1-18.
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
extent AS (
  SELECT metric_type, seas, team, min(week) AS first_week, max(week) AS last_week
  FROM report_rows GROUP BY metric_type, seas, team
)
SELECT e.metric_type, e.seas, e.team, e.first_week, e.last_week,
       t.team_name || ' ' || e.metric_type AS title,
       CAST(e.seas AS VARCHAR) || '  | Weeks ' || CAST(e.first_week AS VARCHAR) || ' - ' || CAST(e.last_week AS VARCHAR) AS subtitle,
       e.metric_type || '_' || e.team || '_Weeks_' || CAST(e.first_week AS VARCHAR) || '-' || CAST(e.last_week AS VARCHAR) || '.png' AS file_name
FROM extent e LEFT JOIN teams t ON e.team = t.team_abbr
