-- uses: credits
SELECT
    species_id, species_name, type_1, type_2,
    (sum(earned * (10 + longevity)) * 0.1)::DECIMAL(20, 2) AS greatness_metric,
    gen,
    max(longevity) AS longevity,
    count(*) FILTER (placement = 1 AND tier = 'world') AS times_won_world,
    count(*) FILTER (placement = 1 AND tier = 'national') AS times_won_international,
    count(*) FILTER (placement = 1 AND tier = 'international') AS times_won_national,
    count(*) FILTER (placement = 1 AND tier = 'regional') AS times_won_regional,
    count(*) FILTER (placement = 1 AND tier IN ('special', 'other')) AS times_won_other,
    img_url
FROM credits
GROUP BY ALL
