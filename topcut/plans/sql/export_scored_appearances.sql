-- uses: classified_appearances, name_totals
SELECT
    event_id, placement, player_name, raw_name, era, tier, placement_type, weight, points,
    longevity,
    (earned * (10 + longevity) * 0.1)::DECIMAL(20, 2) AS score
FROM classified_appearances LEFT JOIN name_totals USING (raw_name)
