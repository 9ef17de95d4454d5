WITH fetches AS (
    SELECT
        *,
        html <> lag(html IGNORE NULLS) OVER (PARTITION BY url ORDER BY fetched_at, page_id)
            AS is_change
    FROM site_pages
)
SELECT
    url,
    count(*) AS n_fetches,
    count(*) FILTER (html IS NULL) AS n_failed,
    count(*) FILTER (is_change) AS n_changes,
    max(fetched_at) FILTER (is_change) AS last_changed_at,
    last(html IS NULL ORDER BY fetched_at, page_id) AS is_failing
FROM fetches
GROUP BY url
