-- Ball and shooter frames of every attempt.
WITH a AS (SELECT DISTINCT game_id, event_num AS event_id, msg_type, player1_id AS shooter_id
      FROM play_events WHERE msg_type IN (1, 2) AND player1_id IS NOT NULL)
SELECT m.game_id, m.event_id, a.msg_type, a.shooter_id, m.player_id, m.frame_ts, m.x_loc, m.y_loc, m.radius,
       m.game_clock, m.shot_clock
FROM moments m JOIN a ON m.game_id = a.game_id AND m.event_id = a.event_id
WHERE m.player_id = -1 OR m.player_id = a.shooter_id
