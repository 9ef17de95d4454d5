-- uses: classified_appearances, resolved_names, generations
SELECT
    event_id, placement, player_name,
    count(*) AS n_members,
    count(*) - count(species_id) AS n_unmatched,
    count(species_id) - count(DISTINCT species_id) AS n_repeated,
    count(*) FILTER (gen > try_cast(regexp_extract(era, '^gen_(\d)$', 1) AS INT)) AS n_too_new
FROM classified_appearances
LEFT JOIN resolved_names USING (raw_name)
LEFT JOIN generations USING (species_id)
GROUP BY ALL
HAVING n_members <> 6 OR n_unmatched + n_repeated + n_too_new > 0
