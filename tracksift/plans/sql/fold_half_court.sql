-- Ball positions reflected onto one half court.
SELECT game_id, event_id, frame_ts,
       CASE WHEN x_loc >= 47 THEN 94 - x_loc ELSE x_loc END AS fx,
       CASE WHEN x_loc >= 47 THEN 50 - y_loc ELSE y_loc END AS fy
FROM moments WHERE player_id = -1
