-- uses: greatness_ranking, incremental_ranking
WITH earlier AS (
    SELECT
        species_id, species_name, greatness_metric AS old_metric,
        rank() OVER (ORDER BY greatness_metric DESC) AS old_rank
    FROM greatness_ranking
),
later AS (
    SELECT
        species_id, species_name, greatness_metric AS new_metric,
        rank() OVER (ORDER BY greatness_metric DESC) AS new_rank
    FROM incremental_ranking
)
SELECT
    species_id, species_name, old_metric, new_metric,
    (coalesce(new_metric, 0) - coalesce(old_metric, 0))::DECIMAL(20, 2) AS metric_change,
    old_rank, new_rank,
    CASE
        WHEN old_rank IS NULL THEN 'entered'
        WHEN new_rank IS NULL THEN 'left'
        ELSE ['up', 'same', 'down'][sign(new_rank - old_rank) + 2]
    END AS movement
FROM earlier FULL JOIN later USING (species_id, species_name)
