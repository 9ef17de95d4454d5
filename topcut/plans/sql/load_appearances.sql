-- uses: scraped_members
SELECT event_id, placement, player_name, player_country, raw_name
FROM scraped_members m
WHERE scraped_at = (SELECT max(scraped_at) FROM scraped_standings s WHERE s.event_id = m.event_id)
QUALIFY row_number()
    OVER (PARTITION BY event_id, placement, player_name, raw_name ORDER BY row_no) = 1
