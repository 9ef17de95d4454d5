WITH numbers(table_name, column_name, bad_value, event_id) AS (
    SELECT 'scraped_tournaments', 'num_players', num_players, event_id FROM scraped_tournaments
    UNION ALL
    SELECT 'scraped_standings', 'placement', placement, event_id FROM scraped_standings
),
offenders AS (
    FROM numbers
    WHERE try_cast(regexp_extract(bad_value, '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1) AS INT)
        IS NULL
    UNION ALL
    SELECT 'scraped_tournaments', 'ruleset', ruleset, event_id FROM scraped_tournaments
    WHERE ruleset <> '' AND ruleset NOT IN (SELECT ruleset FROM ruleset_eras)
    UNION ALL
    SELECT 'tournaments', 'era', era, event_id FROM tournaments
    WHERE era NOT IN (SELECT era FROM ruleset_eras)
    UNION ALL
    SELECT 'appearances', 'placement', placement::VARCHAR, event_id FROM appearances
    WHERE placement < 1
)
SELECT table_name, column_name, bad_value, count(*) AS n_rows, count(DISTINCT event_id) AS n_events
FROM offenders
WHERE bad_value IS NOT NULL
GROUP BY ALL
