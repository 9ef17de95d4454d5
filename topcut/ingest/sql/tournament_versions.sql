WITH readings AS (
    SELECT
        *,
        (date_text, event_country, title, num_players, winner, ruleset) AS details,
        details IS DISTINCT FROM lag(details) OVER (PARTITION BY event_id ORDER BY scraped_at)
            AS is_new
    FROM (SELECT DISTINCT * FROM scraped_tournaments)
),
numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY event_id ORDER BY scraped_at) AS number
    FROM readings
)
SELECT
    event_id,
    number::INT AS version_no,
    min(scraped_at) AS valid_from,
    lead(valid_from) OVER (PARTITION BY event_id ORDER BY number) AS valid_to,
    count(*) AS n_readings,
    date_text, event_country, title, num_players, winner, ruleset
FROM numbered
GROUP BY event_id, number, date_text, event_country, title, num_players, winner, ruleset
