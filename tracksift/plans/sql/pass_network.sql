-- Passes between team mates: changes of the ball's holder within a play.
WITH m AS (SELECT DISTINCT game_id, event_id, frame_ts, player_id, team_id, x_loc, y_loc FROM moments),
f AS (SELECT * FROM m QUALIFY event_id = min(event_id) OVER (PARTITION BY game_id, frame_ts)),
h AS (SELECT p.game_id, p.event_id, p.frame_ts, p.player_id, p.team_id
      FROM f p JOIN f b ON p.game_id = b.game_id AND p.frame_ts = b.frame_ts AND p.player_id <> -1 AND b.player_id = -1
      WHERE sqrt((p.x_loc - b.x_loc) ** 2 + (p.y_loc - b.y_loc) ** 2) <= 1
      QUALIFY row_number() OVER (PARTITION BY p.game_id, p.frame_ts
                                 ORDER BY sqrt((p.x_loc - b.x_loc) ** 2 + (p.y_loc - b.y_loc) ** 2), p.player_id) = 1),
t AS (SELECT team_id, player_id AS receiver_id, lag(player_id) OVER w AS passer_id, lag(team_id) OVER w AS passer_team
      FROM h WINDOW w AS (PARTITION BY game_id, event_id ORDER BY frame_ts))
SELECT team_id, passer_id, receiver_id, count(*) AS passes FROM t
WHERE passer_id <> receiver_id AND passer_team = team_id GROUP BY ALL
