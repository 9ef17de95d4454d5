-- uses: teams
SELECT
    d.player_name,
    d.played_on,
    sum(earned) FILTER (t.played_on = d.played_on)::BIGINT AS day_points,
    sum(earned)::BIGINT AS points_365d,
    count(*) AS teams_365d
FROM (SELECT DISTINCT player_name, played_on FROM teams) d
JOIN teams t ON t.player_name = d.player_name AND d.played_on - t.played_on BETWEEN 0 AND 364
GROUP BY d.player_name, d.played_on
