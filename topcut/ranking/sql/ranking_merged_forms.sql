-- uses: classified_appearances, resolved_names
WITH members AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY event_id, placement, player_name, species_id) = 1 AS counts
    FROM classified_appearances JOIN resolved_names USING (raw_name)
    WHERE placement <= 8
)
SELECT
    species_id, species_name,
    count(*) FILTER (counts) AS n_teams,
    count(DISTINCT raw_name) AS n_forms,
    count(DISTINCT era) AS longevity,
    (sum(earned) FILTER (counts) * (10 + longevity) * 0.1)::DECIMAL(20, 2) AS greatness_metric,
    rank() OVER (ORDER BY greatness_metric DESC) AS score_rank
FROM members
GROUP BY species_id, species_name
