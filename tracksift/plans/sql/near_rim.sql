-- Ball rows at rim height near a hoop.
WITH b AS (SELECT game_id, event_id, frame_ts, x_loc, y_loc, radius,
                  sqrt((x_loc - 5) * (x_loc - 5) + (y_loc - 25) * (y_loc - 25)) AS d1,
                  sqrt((x_loc - 89) * (x_loc - 89) + (y_loc - 25) * (y_loc - 25)) AS d2
           FROM moments WHERE player_id = -1)
SELECT * FROM b WHERE radius >= 10 AND least(d1, d2) <= 2
