-- League-wide weekly category shares.
WITH shares AS (
  {build_share_tables}
),
per AS (SELECT metric_type, seas, week, category, CAST(sum(plays) AS BIGINT) AS league_plays
        FROM shares GROUP BY metric_type, seas, week, category)
SELECT *, CAST(sum(league_plays) OVER (PARTITION BY metric_type, seas, week) AS BIGINT) AS week_plays,
       league_plays / sum(league_plays) OVER (PARTITION BY metric_type, seas, week) AS league_rate
FROM per
