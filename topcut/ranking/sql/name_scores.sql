-- uses: name_totals
SELECT raw_name, species_id, type_1, type_2, n_scoring, longevity, score AS greatness_metric
FROM name_totals LEFT JOIN species ON raw_name = species_name
