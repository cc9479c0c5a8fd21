-- Latest (season, week) with a scored game.
WITH played AS (
  SELECT season, week FROM schedule WHERE home_score IS NOT NULL AND away_score IS NOT NULL
)
SELECT (SELECT season FROM played ORDER BY season DESC, week DESC LIMIT 1) AS season,
       (SELECT week FROM played ORDER BY season DESC, week DESC LIMIT 1) AS week
