-- uses: teams
WITH members AS (SELECT *, count(*) OVER (PARTITION BY raw_name) AS n FROM appearances)
SELECT
    a.raw_name AS name_a,
    b.raw_name AS name_b,
    count(*) AS n_teams,
    count(*) FILTER (placement <= 8) AS n_top8,
    n_teams / a.n AS share_of_a,
    n_teams / b.n AS share_of_b,
    n_teams * (SELECT count(*) FROM teams) / (a.n * b.n) AS lift
FROM members a JOIN members b USING (event_id, placement, player_name)
WHERE a.raw_name < b.raw_name
GROUP BY a.raw_name, b.raw_name, a.n, b.n
HAVING n_teams >= 5
