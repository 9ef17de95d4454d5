-- uses: scraped_members
SELECT DISTINCT event_id, placement, player_name, raw_name FROM scraped_members
