-- Court coordinates in metres.
SELECT game_id, event_id, player_id, frame_ts, x_loc * 0.3048e0 AS x_m, y_loc * 0.3048e0 AS y_m, radius * 0.3048e0 AS z_m
FROM moments
