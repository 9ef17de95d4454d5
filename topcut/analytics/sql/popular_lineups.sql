-- uses: teams
SELECT
    array_to_string(members, '|') AS lineup,
    count(*) AS n_teams,
    count(DISTINCT player_name) AS n_players,
    count(*) FILTER (placement = 1) AS n_titles,
    min(placement) AS best_placement,
    min(played_on) AS first_date,
    first(player_name ORDER BY played_on, placement, player_name) FILTER (played_on IS NOT NULL)
        AS first_player
FROM teams
GROUP BY members
HAVING n_players >= 2
