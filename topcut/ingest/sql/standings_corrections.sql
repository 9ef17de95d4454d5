WITH contents AS (
    SELECT
        event_id, scraped_at AS read_at, placement, player, country,
        coalesce(array_to_string(list_sort(list_distinct([m FOR m IN team IF m <> ''])), '|'), '')
            AS team
    FROM scraped_standings
),
steps AS (
    SELECT *, lag(scraped_at) OVER (PARTITION BY event_id ORDER BY scraped_at) AS previous_at
    FROM (SELECT DISTINCT event_id, scraped_at FROM scraped_standings)
    QUALIFY previous_at IS NOT NULL
),
later AS (
    SELECT * EXCLUDE (read_at) FROM steps JOIN contents USING (event_id) WHERE read_at = scraped_at
),
earlier AS (
    SELECT * EXCLUDE (read_at) FROM steps JOIN contents USING (event_id) WHERE read_at = previous_at
)
SELECT event_id, scraped_at, previous_at, change_kind, placement, player, country, team
FROM (
    SELECT *, 'added' AS change_kind FROM (FROM later EXCEPT FROM earlier)
    UNION ALL
    SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM later)
)
