-- uses: credits
SELECT
    era, tier, species_id, species_name,
    sum(earned)::BIGINT AS total_points,
    count(*) AS n_scoring,
    count(*) FILTER (placement = 1) AS n_wins,
    rank() OVER (PARTITION BY era, tier ORDER BY total_points DESC) AS score_rank
FROM credits
WHERE era IS NOT NULL
GROUP BY era, tier, species_id, species_name
QUALIFY score_rank <= 10
