-- Planar step of every row from the previous row of its track.
WITH d AS (SELECT *, row_number() OVER w AS pos, x_loc - lag(x_loc) OVER w AS dx, y_loc - lag(y_loc) OVER w AS dy
           FROM moments WINDOW w AS (PARTITION BY game_id, event_id, player_id ORDER BY frame_ts))
SELECT game_id, event_id, player_id, frame_ts, sqrt(dx * dx + dy * dy) AS step FROM d
