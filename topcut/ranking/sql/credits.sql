-- uses: classified_appearances, name_totals, name_matches, generations
SELECT *
FROM classified_appearances
JOIN name_totals USING (raw_name)
JOIN name_matches USING (raw_name)
JOIN generations USING (species_id)
WHERE placement <= 8
