-- uses: load_tournaments AS tournaments, load_appearances AS appearances, greatness_ranking
SELECT * FROM greatness_ranking
