-- Season records over games with both scores.
WITH results AS (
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
SELECT season, team, CAST(count(*) AS BIGINT) AS games,
       CAST(count(*) FILTER (WHERE result = 'W') AS BIGINT) AS wins,
       CAST(count(*) FILTER (WHERE result = 'L') AS BIGINT) AS losses,
       CAST(count(*) FILTER (WHERE result = 'T') AS BIGINT) AS ties,
       CAST(sum(CASE WHEN team = home_team THEN home_score ELSE away_score END) AS BIGINT) AS points_for,
       CAST(sum(CASE WHEN team = home_team THEN away_score ELSE home_score END) AS BIGINT) AS points_against
FROM results
WHERE home_score IS NOT NULL AND away_score IS NOT NULL
GROUP BY season, team
