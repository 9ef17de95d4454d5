WITH results AS (
    SELECT event_id, player_name, min(placement) AS result
    FROM appearances GROUP BY ALL HAVING result <= 8
)
SELECT a.player_name AS player, b.player_name AS opponent, a.result AS own, b.result AS other
FROM results a JOIN results b ON a.event_id = b.event_id AND a.player_name <> b.player_name
