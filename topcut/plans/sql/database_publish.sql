-- uses: greatness_ranking
SELECT * FROM greatness_ranking
