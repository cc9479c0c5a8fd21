-- The NYG Air Yards report of the current season.
WITH report AS (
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
  labelled AS (
    SELECT *, CAST(sum(CAST(rate AS DECIMAL(18,12))) OVER (PARTITION BY seas, team, category) AS DOUBLE)
           / count(rate) OVER (PARTITION BY seas, team, category) AS avg_rate,
           CAST(CAST(round_even(rate * 100, 0) AS BIGINT) AS VARCHAR) || '%' AS rate2
    FROM report_rows
  ),
  results AS (
    SELECT game_id, home_team AS team, season, week, away_team AS opponent, home_team, home_score,
           away_team, away_score,
           CASE WHEN home_score > away_score THEN 'W' WHEN home_score < away_score THEN 'L' ELSE 'T' END AS result,
           coalesce(CAST(home_score AS VARCHAR), 'NA') || '-' || coalesce(CAST(away_score AS VARCHAR), 'NA') AS score_text
    FROM schedule
    UNION ALL
    SELECT game_id, away_team AS team, season, week, home_team AS opponent, home_team, home_score,
           away_team, away_score,
           CASE WHEN away_score > home_score THEN 'W' WHEN away_score < home_score THEN 'L' ELSE 'T' END AS result,
           coalesce(CAST(home_score AS VARCHAR), 'NA') || '-' || coalesce(CAST(away_score AS VARCHAR), 'NA') AS score_text
    FROM schedule
  )
  SELECT l.seas, l.team, l.opp, l.week, l.category, l.plays, l.rate, l.metric_type, l.avg_rate, l.rate2,
         t.team_name, t.team_color, t.team_color2, t.team_color3, t.team_division, t.team_logo_espn,
         r.game_id, r.home_team, r.home_score, r.away_team, r.away_score, r.result, r.score_text
  FROM labelled l
  LEFT JOIN teams t ON l.team = t.team_abbr
  LEFT JOIN results r ON r.season = l.seas AND r.team = l.team AND r.week = l.week
),
played AS (
  SELECT season, week FROM schedule WHERE home_score IS NOT NULL AND away_score IS NOT NULL
)
SELECT seas, team, opp, week, category, plays, rate, metric_type, avg_rate, rate2, team_name,
       game_id, result, score_text
FROM report
WHERE team = 'NYG' AND seas = (SELECT season FROM played ORDER BY season DESC, week DESC LIMIT 1)
