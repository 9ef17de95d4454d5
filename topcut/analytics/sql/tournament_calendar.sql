-- uses: classified_tournaments
SELECT
    year(played_on)::INT AS event_year,
    tier,
    count(*) AS n_events,
    count(DISTINCT nullif(event_country, '')) AS n_countries,
    sum(num_players)::BIGINT AS total_players,
    median(num_players::DOUBLE) AS median_players
FROM classified_tournaments
GROUP BY ALL
