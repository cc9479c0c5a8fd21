-- Every team code value by source table and column.
WITH codes AS (
SELECT 'charts.off' AS source, "off" AS code, CAST(count(*) AS BIGINT) AS row_count,
       any_value(CASE "off" WHEN 'ARZ' THEN 'ARI' WHEN 'BLT' THEN 'BAL' WHEN 'CLV' THEN 'CLE' WHEN 'HST' THEN 'HOU' ELSE "off" END) AS mapped
FROM charts GROUP BY "off"
UNION ALL
SELECT 'charts.def' AS source, "def" AS code, CAST(count(*) AS BIGINT) AS row_count,
       any_value(CASE "def" WHEN 'ARZ' THEN 'ARI' WHEN 'BLT' THEN 'BAL' WHEN 'CLV' THEN 'CLE' WHEN 'HST' THEN 'HOU' ELSE "def" END) AS mapped
FROM charts GROUP BY "def"
UNION ALL
SELECT 'plays.off' AS source, "off" AS code, CAST(count(*) AS BIGINT) AS row_count,
       any_value("off") AS mapped
FROM plays GROUP BY "off"
UNION ALL
SELECT 'plays.def' AS source, "def" AS code, CAST(count(*) AS BIGINT) AS row_count,
       any_value("def") AS mapped
FROM plays GROUP BY "def"
UNION ALL
SELECT 'games.home' AS source, "home" AS code, CAST(count(*) AS BIGINT) AS row_count,
       any_value("home") AS mapped
FROM games GROUP BY "home"
UNION ALL
SELECT 'games.away' AS source, "away" AS code, CAST(count(*) AS BIGINT) AS row_count,
       any_value("away") AS mapped
FROM games GROUP BY "away"
UNION ALL
SELECT 'pbp.posteam' AS source, "posteam" AS code, CAST(count(*) AS BIGINT) AS row_count,
       any_value("posteam") AS mapped
FROM pbp GROUP BY "posteam"
UNION ALL
SELECT 'pbp.defteam' AS source, "defteam" AS code, CAST(count(*) AS BIGINT) AS row_count,
       any_value("defteam") AS mapped
FROM pbp GROUP BY "defteam"
UNION ALL
SELECT 'schedule.home_team' AS source, "home_team" AS code, CAST(count(*) AS BIGINT) AS row_count,
       any_value("home_team") AS mapped
FROM schedule GROUP BY "home_team"
UNION ALL
SELECT 'schedule.away_team' AS source, "away_team" AS code, CAST(count(*) AS BIGINT) AS row_count,
       any_value("away_team") AS mapped
FROM schedule GROUP BY "away_team"
)
SELECT source, code, row_count, mapped, (mapped IN (SELECT team_abbr FROM teams)) IS TRUE AS known FROM codes
