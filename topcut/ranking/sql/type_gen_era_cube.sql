-- uses: credits
WITH typed AS (
    SELECT *, unnest(if(coalesce(type_1, type_2) IS NULL, [NULL], list_distinct([type_1, type_2])))
        AS species_type
    FROM credits
)
SELECT
    grouping(gen, era)::INT AS rolled_up, species_type, gen, era,
    count(*) AS n_credits,
    sum(earned)::BIGINT AS total_points,
    count(DISTINCT species_id) AS n_species
FROM typed
GROUP BY species_type, CUBE (gen, era)
UNION ALL
SELECT
    4 + grouping(gen, era)::INT, NULL, gen, era,
    count(*), sum(earned)::BIGINT, count(DISTINCT species_id)
FROM credits
GROUP BY CUBE (gen, era)
HAVING count(*) > 0
