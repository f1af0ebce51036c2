-- Ball positions snapped to the nearest foot.
SELECT game_id, event_id, frame_ts, CAST(round(x_loc) AS DOUBLE) AS bin_x, CAST(round(y_loc) AS DOUBLE) AS bin_y
FROM moments WHERE player_id = -1
