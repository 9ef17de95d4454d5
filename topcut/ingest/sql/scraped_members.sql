SELECT *
FROM (
    SELECT
        event_id, scraped_at, row_no,
        try_cast(regexp_extract(placement, '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1) AS INT)
            AS placement,
        player AS player_name,
        country AS player_country,
        unnest(team) AS raw_name
    FROM scraped_standings
)
WHERE placement IS NOT NULL AND player_name IS NOT NULL AND raw_name <> ''
