-- Ball rows and the rows of the five lowest roster ids.
SELECT player_id, game_id, event_id, x_loc, y_loc, radius, game_clock, shot_clock, frame_ts FROM moments
WHERE player_id = -1 OR player_id IN (SELECT player_id FROM players ORDER BY player_id LIMIT 5)
