-- Final state of the streamed current-play table.
SELECT game_id, play_id, season, week, posteam, epa, yards_gained, updated_at
FROM pbp
QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY updated_at DESC) = 1
