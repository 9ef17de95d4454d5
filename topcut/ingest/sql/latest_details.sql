SELECT * FROM scraped_tournaments
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY scraped_at DESC) = 1
