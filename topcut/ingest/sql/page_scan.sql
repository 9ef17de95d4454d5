WITH fetches AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY url) AS n_fetches,
        regexp_extract(url, '^https://results\.example\.com/events/([1-9]\d{0,17})/$', 1) AS id
    FROM site_pages
)
SELECT
    url, page_id, fetched_at,
    CASE
        WHEN starts_with(url, 'https://results.example.com/events/?') THEN 'index'
        WHEN id <> '' THEN 'event'
        ELSE 'other'
    END AS kind,
    try_cast(id AS BIGINT) AS event_id,
    length(html) AS n_chars,
    n_fetches
FROM fetches
WHERE html IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1
