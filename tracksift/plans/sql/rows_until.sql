-- Attempt frames up to the first rim arrival.
WITH a AS (SELECT DISTINCT game_id, event_num AS event_id, msg_type, player1_id AS shooter_id
      FROM play_events WHERE msg_type IN (1, 2) AND player1_id IS NOT NULL),
e AS (SELECT m.game_id, m.event_id, m.player_id, m.frame_ts, m.x_loc, m.y_loc, m.radius
      FROM moments m JOIN a ON m.game_id = a.game_id AND m.event_id = a.event_id
      WHERE m.player_id = -1 OR m.player_id = a.shooter_id),
anc AS (SELECT game_id, event_id, min(frame_ts) AS anchor_ts FROM e WHERE player_id = -1 AND radius >= 10 AND least(sqrt((x_loc - 5) * (x_loc - 5) + (y_loc - 25) * (y_loc - 25)),
                            sqrt((x_loc - 89) * (x_loc - 89) + (y_loc - 25) * (y_loc - 25))) <= 2
        GROUP BY game_id, event_id)
SELECT e.game_id, e.event_id, e.player_id, e.frame_ts, e.x_loc, e.y_loc, anc.anchor_ts
FROM e JOIN anc ON e.game_id = anc.game_id AND e.event_id = anc.event_id WHERE e.frame_ts <= anc.anchor_ts
