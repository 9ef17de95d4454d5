-- uses: name_matches
SELECT raw_name, species_id, species_name
FROM name_matches
QUALIFY row_number() OVER (PARTITION BY raw_name ORDER BY length(species_name) DESC, species_id) = 1
