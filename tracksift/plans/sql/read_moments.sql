-- Tracking frames with the declared types.
SELECT team_id, player_id, x_loc, y_loc, radius, game_clock, shot_clock, quarter, game_id, event_id, frame_ts FROM moments
