-- Seconds on the floor and shots made and missed by and against each five-player lineup.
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
shots AS (SELECT DISTINCT rel.game_id, rel.event_id, rel.frame_ts, msg_type, team_id FROM rel
          JOIN p ON p.game_id = rel.game_id AND p.event_id = rel.event_id AND p.frame_ts = rel.frame_ts AND p.player_id = shooter_id),
ids AS (SELECT DISTINCT game_id, frame_ts, team_id, player_id FROM p),
five AS (SELECT game_id, frame_ts, team_id, string_agg(player_id, '-' ORDER BY player_id) AS lineup
         FROM ids GROUP BY ALL HAVING count(*) = 5),
floor_time AS (SELECT team_id, lineup, count(*) / 25e0 AS seconds FROM five GROUP BY ALL),
taken AS (SELECT five.team_id, lineup, msg_type, shots.team_id = five.team_id AS own FROM five JOIN shots USING (game_id, frame_ts))
SELECT f.team_id, f.lineup, f.seconds, count(*) FILTER (own AND msg_type = 1) AS made, count(*) FILTER (own AND msg_type = 2) AS missed,
       count(*) FILTER (NOT own AND msg_type = 1) AS allowed_made, count(*) FILTER (NOT own AND msg_type = 2) AS allowed_missed
FROM floor_time f LEFT JOIN taken t ON t.team_id = f.team_id AND t.lineup = f.lineup GROUP BY f.team_id, f.lineup, f.seconds
