-- Opponent's season-to-date category shares before each game.
WITH shares AS (
  {build_share_tables}
),
weekly AS (
  SELECT metric_type, seas, team, week, category, sum(plays) AS plays
  FROM shares WHERE team IS NOT NULL GROUP BY ALL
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
),
before AS (
  SELECT r.game_id, r.season AS seas, r.week, r.team, r.opponent, w.metric_type, w.category,
         sum(w.plays) AS opp_plays_before
  FROM results r JOIN weekly w ON w.seas = r.season AND w.team = r.opponent AND w.week < r.week
  GROUP BY ALL
)
SELECT game_id, seas, week, team, opponent, metric_type, category,
       CAST(opp_plays_before AS BIGINT) AS opp_plays_before,
       CAST(sum(opp_plays_before) OVER (PARTITION BY game_id, team, metric_type) AS BIGINT) AS opp_total_before,
       opp_plays_before / sum(opp_plays_before) OVER (PARTITION BY game_id, team, metric_type) AS opp_share_before
FROM before
