-- Earliest ball frame per play at rim height near a hoop.
SELECT game_id, event_id, min(frame_ts) AS first_ts FROM moments
WHERE player_id = -1 AND radius >= 10 AND least(sqrt((x_loc - 5) * (x_loc - 5) + (y_loc - 25) * (y_loc - 25)),
                            sqrt((x_loc - 89) * (x_loc - 89) + (y_loc - 25) * (y_loc - 25))) <= 2
GROUP BY game_id, event_id
