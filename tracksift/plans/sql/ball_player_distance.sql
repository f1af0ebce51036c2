-- Ball position and ball-to-shooter distance per attempt frame.
WITH a AS (SELECT DISTINCT game_id, event_num AS event_id, msg_type, player1_id AS shooter_id
      FROM play_events WHERE msg_type IN (1, 2) AND player1_id IS NOT NULL),
f AS (SELECT DISTINCT m.game_id, m.event_id, a.msg_type, a.shooter_id, m.player_id, m.frame_ts,
             m.x_loc, m.y_loc, m.radius
      FROM moments m JOIN a ON m.game_id = a.game_id AND m.event_id = a.event_id
      WHERE m.player_id = -1 OR m.player_id = a.shooter_id),
bf AS (SELECT * FROM f WHERE player_id = -1),
sf AS (SELECT * FROM f WHERE player_id <> -1),
pr AS (SELECT bf.game_id, bf.event_id, bf.msg_type, bf.shooter_id, bf.frame_ts, bf.x_loc, bf.y_loc, bf.radius,
              sqrt((bf.x_loc - sf.x_loc) * (bf.x_loc - sf.x_loc) + (bf.y_loc - sf.y_loc) * (bf.y_loc - sf.y_loc)) AS pair_distance
       FROM bf LEFT JOIN sf ON bf.game_id = sf.game_id AND bf.event_id = sf.event_id AND bf.frame_ts = sf.frame_ts)
SELECT game_id, event_id, frame_ts, x_loc, y_loc, radius, pair_distance FROM pr
