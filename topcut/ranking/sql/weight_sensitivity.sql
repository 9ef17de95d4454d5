-- uses: credits
WITH weightings AS (
    SELECT [w, i, n, r] AS weights
    FROM range(1, 6) a(w), range(1, 6) b(i), range(1, 6) c(n), range(1, 6) d(r)
    WHERE w >= i AND i >= n AND n >= r
),
ranks AS (
    SELECT
        weights, species_id,
        sum(
            coalesce(
                weights[list_position(['world', 'international', 'national', 'regional'], tier)], 1
            ) * points * (10 + longevity)
        ) AS tenths,
        rank() OVER (PARTITION BY weights ORDER BY tenths DESC) AS place
    FROM credits, weightings
    GROUP BY weights, species_id
)
SELECT
    species_id,
    max(place) FILTER (weights = [5, 3, 2, 1]) AS default_rank,
    min(place) AS best_rank,
    max(place) AS worst_rank,
    avg(place) AS mean_rank,
    count(*) FILTER (place <= 10) AS n_top10
FROM ranks
GROUP BY ALL
