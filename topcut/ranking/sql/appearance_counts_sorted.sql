-- uses: classified_appearances, name_totals
SELECT
    raw_name, era, tier, placement_type, count(*) AS n, longevity,
    row_number() OVER (
        ORDER BY
            raw_name,
            era NULLS LAST,
            list_position(
                ['world', 'international', 'national', 'regional', 'special', 'other'], tier
            ) NULLS LAST,
            list_position(['winner', 'runner-up', 'top8', 'other'], placement_type)
    ) AS sort_position
FROM classified_appearances LEFT JOIN name_totals USING (raw_name)
GROUP BY raw_name, era, tier, placement_type, longevity
