-- uses: teams
SELECT a.raw_name AS name_a, b.raw_name AS name_b, c.raw_name AS name_c, count(*) AS n_teams
FROM appearances a
JOIN appearances b USING (event_id, placement, player_name)
JOIN appearances c USING (event_id, placement, player_name)
WHERE a.raw_name < b.raw_name AND b.raw_name < c.raw_name
GROUP BY ALL
HAVING 500 * n_teams >= (SELECT count(*) FROM teams)
