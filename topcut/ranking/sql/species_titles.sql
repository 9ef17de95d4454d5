-- uses: credits, greatness_ranking
SELECT
    species_id, species_name, COLUMNS('times_won_.*'),
    row_number() OVER (ORDER BY times_won_world DESC, species_id) AS sort_position
FROM greatness_ranking
WHERE species_id IN (SELECT species_id FROM credits WHERE placement = 1)
