-- uses: teams
SELECT
    country,
    count(*) AS n_teams,
    count(DISTINCT player_name) AS n_players,
    count(*) FILTER (placement = 1) AS n_first,
    count(*) FILTER (placement = 2) AS n_second,
    count(*) FILTER (placement <= 8 AND placement NOT IN (1, 2)) AS n_other_top8,
    sum(earned)::BIGINT AS total_points,
    count(*) FILTER (placement = 1 AND event_country = country) AS n_home_titles,
    rank() OVER (ORDER BY total_points DESC) AS score_rank
FROM teams
WHERE country IS NOT NULL
GROUP BY country
