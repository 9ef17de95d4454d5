-- uses: credits, greatness_ranking
WITH rescored AS (
    SELECT
        species_id,
        sum(
            coalesce(MAP {'world': 5, 'international': 4, 'national': 3, 'regional': 2}[tier], 1)
            * points * (10 + longevity)
        ) AS tenths
    FROM credits GROUP BY ALL
)
SELECT
    r.* REPLACE (
        (tenths * 0.1)::DECIMAL(20, 2) AS greatness_metric,
        r.times_won_national AS times_won_international,
        r.times_won_international AS times_won_national
    ),
    row_number() OVER (ORDER BY tenths DESC, species_id) AS sort_position
FROM greatness_ranking r JOIN rescored USING (species_id)
