-- uses: upsert_tournaments AS tournaments, replace_event_results AS appearances, greatness_ranking
SELECT * FROM greatness_ranking
