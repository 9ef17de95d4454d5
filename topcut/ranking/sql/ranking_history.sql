-- uses: classified_tournaments, classified_appearances, name_matches
WITH name_years AS (
    SELECT as_of_year, raw_name, sum(earned) AS earnings, count(DISTINCT era) AS n_eras
    FROM (SELECT DISTINCT year(played_on)::INT AS as_of_year FROM classified_tournaments)
    JOIN classified_appearances ON year(played_on) <= as_of_year
    WHERE placement <= 8
    GROUP BY ALL
)
SELECT
    as_of_year, species_id,
    (sum(earnings * (10 + n_eras)) * 0.1)::DECIMAL(20, 2) AS greatness_metric,
    max(n_eras) AS longevity,
    rank() OVER (PARTITION BY as_of_year ORDER BY greatness_metric DESC) AS score_rank
FROM name_years JOIN name_matches USING (raw_name)
GROUP BY as_of_year, species_id
