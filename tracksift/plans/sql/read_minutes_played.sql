-- Box-score playing time as (game_id, player_id, sec).
SELECT game_id, player_id, sec FROM minutes_played
