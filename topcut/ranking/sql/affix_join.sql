-- uses: name_matches
SELECT
    raw_name, species_id, species_name,
    CASE
        WHEN species_id IS NULL THEN 'none'
        WHEN raw_name = species_name THEN 'exact'
        WHEN starts_with(raw_name, species_name || ' ') THEN 'prefix'
        ELSE 'suffix'
    END AS match_kind,
    count(species_id) OVER (PARTITION BY raw_name) AS n_matches,
    n_appearances
FROM (SELECT raw_name, count(*) AS n_appearances FROM appearances GROUP BY ALL)
LEFT JOIN name_matches USING (raw_name)
