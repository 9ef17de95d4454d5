-- uses: classified_appearances
SELECT
    event_id, placement, player_name, era, played_on, event_country, earned,
    list(raw_name ORDER BY raw_name) AS members,
    min(nullif(player_country, '')) AS country
FROM classified_appearances
GROUP BY ALL
