-- uses: latest_details
SELECT event_id, date_text AS event_date, event_country, title AS event_name, n AS num_players,
    winner, era
FROM (
    SELECT
        *,
        try_cast(regexp_extract(num_players, '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1) AS INT) AS n
    FROM latest_details
)
JOIN ruleset_eras USING (ruleset)
WHERE ruleset <> '' AND (num_players IS NULL OR n IS NOT NULL)
