-- uses: teams
SELECT
    least(winner, loser) AS name_a,
    greatest(winner, loser) AS name_b,
    count(*) FILTER (winner < loser) AS wins_a,
    count(*) FILTER (winner > loser) AS wins_b
FROM teams w
JOIN teams l ON w.event_id = l.event_id AND w.placement = 1 AND l.placement = 2,
    unnest(w.members) AS a(winner),
    unnest(l.members) AS b(loser)
WHERE NOT list_contains(l.members, winner) AND NOT list_contains(w.members, loser)
GROUP BY ALL
