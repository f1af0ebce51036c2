-- Tracking rows without the ball and the team column.
SELECT player_id, x_loc, y_loc, radius, game_clock, shot_clock, quarter, game_id, event_id, frame_ts
FROM moments WHERE player_id <> -1
