-- One row per repeated physical player frame, lowest (frame_ts, event_id) kept.
WITH p AS (SELECT * FROM moments WHERE player_id <> -1),
d AS (SELECT *, row_number() OVER w AS pos, x_loc - lag(x_loc) OVER w AS dx, y_loc - lag(y_loc) OVER w AS dy
      FROM p WINDOW w AS (PARTITION BY game_id, event_id, player_id ORDER BY frame_ts)),
s AS (SELECT *, sqrt(dx * dx + dy * dy) AS step FROM d),
k AS (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY player_id, x_loc, y_loc, quarter, game_clock, shot_clock, game_id
                                     ORDER BY frame_ts, event_id, pos) AS rn FROM s) WHERE rn = 1)
SELECT player_id, game_id, event_id, frame_ts, quarter, game_clock, shot_clock, x_loc, y_loc, step FROM k
