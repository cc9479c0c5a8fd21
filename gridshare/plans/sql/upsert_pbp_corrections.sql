-- The latest version of every play.
SELECT * FROM pbp QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY updated_at DESC) = 1
