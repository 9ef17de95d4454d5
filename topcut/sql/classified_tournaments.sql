SELECT
    *,
    coalesce(
        list_filter(
            ['world', 'international', 'national', 'regional', 'special'],
            lambda word: contains(lower(event_name), word)
        )[1],
        'other'
    ) AS tier,
    CASE
        WHEN regexp_full_match(event_date, '\d\d [A-Z][a-z][a-z] \d\d')
            THEN try_strptime(left(event_date, 7) || '20' || right(event_date, 2), '%d %b %Y')
        WHEN regexp_full_match(event_date, '\d{4}-\d\d-\d\d') AND event_date >= '0001'
            THEN try_strptime(event_date, '%Y-%m-%d')
    END::DATE AS played_on
FROM tournaments
