-- uses: top_cut_games
SELECT
    player AS player_a,
    opponent AS player_b,
    count(*) AS n_meetings,
    count(*) FILTER (own < other) AS wins_a,
    count(*) FILTER (own > other) AS wins_b,
    count(*) FILTER (own = other) AS n_ties
FROM top_cut_games
WHERE player < opponent
GROUP BY ALL
HAVING n_meetings >= 2
