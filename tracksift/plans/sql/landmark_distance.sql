-- Distance of every ball row to both hoops.
SELECT game_id, event_id, frame_ts,
       sqrt((x_loc - 5) * (x_loc - 5) + (y_loc - 25) * (y_loc - 25)) AS d1,
       sqrt((x_loc - 89) * (x_loc - 89) + (y_loc - 25) * (y_loc - 25)) AS d2
FROM moments WHERE player_id = -1
