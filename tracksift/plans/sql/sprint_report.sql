-- Sprints per player and game: number, metres and seconds.
WITH f AS (SELECT game_id, player_id, epoch_us(frame_ts) AS t, x_loc, y_loc FROM moments WHERE player_id <> -1
           QUALIFY row_number() OVER (PARTITION BY game_id, player_id, frame_ts ORDER BY event_id) = 1),
s AS (SELECT *, CASE WHEN t - lag(t) OVER w <= 200000 THEN sqrt((x_loc - lag(x_loc) OVER w) ** 2 + (y_loc - lag(y_loc) OVER w) ** 2) END AS step
      FROM f WINDOW w AS (PARTITION BY game_id, player_id ORDER BY t)),
kept AS (SELECT *, step * 0.3048e0 * 25e0 >= 6 AS fast FROM s WHERE step * 0.3048e0 * 25e0 <= 12),
starts AS (SELECT *, fast AND NOT coalesce(lag(fast) OVER w AND t - lag(t) OVER w <= 200000, false) AS first
           FROM kept WINDOW w AS (PARTITION BY game_id, player_id ORDER BY t)),
runs AS (SELECT *, count(*) FILTER (first) OVER (PARTITION BY game_id, player_id ORDER BY t) AS run FROM starts),
sprints AS (SELECT game_id, player_id, run, sum(step) * 0.3048e0 AS metres, (max(t) - min(t)) / 1e6 AS seconds
            FROM runs WHERE fast GROUP BY ALL HAVING max(t) - min(t) >= 1000000)
SELECT a.player_id, a.game_id, count(run) AS sprints, coalesce(sum(metres), 0) AS metres, coalesce(sum(seconds), 0) AS seconds
FROM (SELECT DISTINCT player_id, game_id FROM f) a LEFT JOIN sprints s ON s.player_id = a.player_id AND s.game_id = a.game_id
GROUP BY a.player_id, a.game_id
