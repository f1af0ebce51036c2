-- Play-by-play as (game_id, event_id, msg_type, player_id).
SELECT game_id, event_num AS event_id, msg_type, player1_id AS player_id FROM play_events
