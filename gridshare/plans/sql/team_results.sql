-- Both sides of every scheduled game.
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
