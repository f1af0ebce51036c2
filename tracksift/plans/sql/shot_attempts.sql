-- Distinct made or missed attempts with a shooter.
WITH a AS (SELECT DISTINCT game_id, event_num AS event_id, msg_type, player1_id AS shooter_id
      FROM play_events WHERE msg_type IN (1, 2) AND player1_id IS NOT NULL)
SELECT game_id, event_id, msg_type, shooter_id FROM a
