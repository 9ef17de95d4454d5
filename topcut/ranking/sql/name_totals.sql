-- uses: classified_appearances
SELECT
    raw_name,
    count(*) AS n_scoring,
    count(DISTINCT era) AS longevity,
    (sum(earned) * (10 + longevity) * 0.1)::DECIMAL(20, 2) AS score
FROM classified_appearances
WHERE placement <= 8
GROUP BY raw_name
