-- Nearest opponent of the shooter in each shot's release frame.
WITH att AS (SELECT DISTINCT game_id, event_num AS event_id, msg_type, player1_id AS shooter_id FROM play_events
             WHERE msg_type IN (1, 2) AND player1_id IS NOT NULL),
b AS (SELECT DISTINCT game_id, event_id, frame_ts, x_loc, y_loc, radius FROM moments WHERE player_id = -1),
rim AS (SELECT game_id, event_id, min(frame_ts) AS rim_ts FROM b
        WHERE radius >= 10 AND least(sqrt((x_loc - 5) ** 2 + (y_loc - 25) ** 2), sqrt((x_loc - 89) ** 2 + (y_loc - 25) ** 2)) <= 2
        GROUP BY ALL),
p AS (SELECT DISTINCT game_id, event_id, frame_ts, player_id, team_id, x_loc, y_loc FROM moments WHERE player_id <> -1),
rel AS (SELECT att.*, max(b.frame_ts) AS frame_ts FROM att JOIN rim USING (game_id, event_id) JOIN b USING (game_id, event_id)
        JOIN p ON p.game_id = b.game_id AND p.event_id = b.event_id AND p.frame_ts = b.frame_ts AND p.player_id = att.shooter_id
        WHERE b.frame_ts <= rim_ts AND sqrt((b.x_loc - p.x_loc) ** 2 + (b.y_loc - p.y_loc) ** 2) <= 1 GROUP BY ALL),
o AS (SELECT rel.game_id, rel.event_id, o.player_id, sqrt((o.x_loc - s.x_loc) ** 2 + (o.y_loc - s.y_loc) ** 2) AS distance
      FROM rel JOIN p s ON s.game_id = rel.game_id AND s.event_id = rel.event_id AND s.frame_ts = rel.frame_ts AND s.player_id = shooter_id
      JOIN p o ON o.game_id = rel.game_id AND o.event_id = rel.event_id AND o.frame_ts = rel.frame_ts AND o.team_id <> s.team_id),
n AS (SELECT * FROM o QUALIFY row_number() OVER (PARTITION BY game_id, event_id ORDER BY distance, player_id) = 1)
SELECT rel.game_id, rel.event_id, shooter_id, msg_type = 1 AS made, n.player_id AS defender_id, distance AS defender_distance
FROM rel LEFT JOIN n USING (game_id, event_id)
