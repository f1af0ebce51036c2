-- Player-games and attempts that the reports leave out, with the first reason.
WITH att AS (SELECT DISTINCT game_id, event_num AS event_id, player1_id AS shooter_id FROM play_events WHERE msg_type IN (1, 2)),
b AS (SELECT DISTINCT game_id, event_id, frame_ts, x_loc, y_loc, radius FROM moments WHERE player_id = -1),
rim AS (SELECT game_id, event_id, min(frame_ts) FILTER (radius >= 10 AND
          least(sqrt((x_loc - 5) ** 2 + (y_loc - 25) ** 2), sqrt((x_loc - 89) ** 2 + (y_loc - 25) ** 2)) <= 2) AS rim_ts
        FROM b GROUP BY ALL),
rel AS (SELECT DISTINCT att.game_id, att.event_id FROM att JOIN rim USING (game_id, event_id) JOIN b USING (game_id, event_id)
        JOIN moments p ON p.game_id = b.game_id AND p.event_id = b.event_id AND p.frame_ts = b.frame_ts AND p.player_id = att.shooter_id
        WHERE b.frame_ts <= rim_ts AND sqrt((b.x_loc - p.x_loc) ** 2 + (b.y_loc - p.y_loc) ** 2) <= 1),
g AS (SELECT DISTINCT game_id, player_id FROM moments WHERE player_id <> -1),
l AS (SELECT DISTINCT game_id, player_id, sec FROM minutes_played)
SELECT 'distance' AS report, g.game_id, g.player_id AS item_id, CASE WHEN sec IS NULL THEN 'no playing time' ELSE 'zero seconds' END AS reason
FROM g LEFT JOIN l USING (game_id, player_id) WHERE sec IS NULL OR sec = 0
UNION ALL
SELECT 'shots', att.game_id, att.event_id, CASE WHEN shooter_id IS NULL THEN 'no shooter' WHEN rim.game_id IS NULL THEN 'no frames'
       WHEN rim_ts IS NULL THEN 'no rim arrival' ELSE 'no release' END
FROM att LEFT JOIN rim USING (game_id, event_id) LEFT JOIN rel USING (game_id, event_id)
WHERE shooter_id IS NULL OR rel.game_id IS NULL
