-- uses: teams
SELECT
    player_name,
    count(*) AS n_top8,
    count(*) FILTER (placement = 1) AS n_titles,
    count(DISTINCT era) AS longevity,
    (sum(earned) * (10 + longevity) * 0.1)::DECIMAL(20, 2) AS greatness_metric,
    rank() OVER (ORDER BY greatness_metric DESC) AS score_rank
FROM teams
WHERE placement <= 8
GROUP BY player_name
