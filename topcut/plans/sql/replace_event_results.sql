-- uses: load_appearances
SELECT *, 'scraped' AS origin FROM load_appearances
UNION ALL
SELECT *, 'stored' FROM appearances ANTI JOIN scraped_standings USING (event_id)
