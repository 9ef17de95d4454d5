WITH entries AS (
    SELECT *, unnest(if(len(team) > 0, team, [NULL])) AS member_name FROM scraped_standings
),
keys AS (
    SELECT
        'appearances' AS check_name, event_id, scraped_at, placement, player, member_name,
        placement IS NULL OR player IS NULL OR member_name IS NULL AS has_null
    FROM entries WHERE member_name IS DISTINCT FROM ''
    UNION ALL BY NAME
    SELECT 'tournaments' AS check_name, event_id, event_id IS NULL AS has_null
    FROM scraped_tournaments
    UNION ALL BY NAME
    SELECT 'species_names' AS check_name, species_name AS member_name,
        species_name IS NULL AS has_null
    FROM species
)
SELECT * EXCLUDE (has_null), if(has_null, 'null_key', 'duplicate') AS reason, count(*) AS n_rows
FROM keys
GROUP BY ALL
HAVING n_rows > 1 OR reason = 'null_key'
