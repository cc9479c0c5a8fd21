-- The stored metrics over cleaned inputs: current plays, distinct games, valid snaps as charted last, no play feed.
WITH pbp AS (SELECT * FROM main.pbp QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY updated_at DESC) = 1),
games AS (SELECT DISTINCT * FROM main.games),
plays AS (SELECT * FROM main.plays WHERE false),
charts AS (
  SELECT * EXCLUDE (valid) FROM (SELECT DISTINCT * FROM ({normalize_charts}) WHERE valid)
  QUALIFY pid IS NULL OR charted_at = max(charted_at) OVER (PARTITION BY gid, pid)
)
SELECT * FROM ({build_share_tables})
