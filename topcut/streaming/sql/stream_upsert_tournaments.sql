-- uses: load_tournaments, latest_details
SELECT t.*, scraped_at FROM load_tournaments t JOIN latest_details USING (event_id)
