SELECT DISTINCT
    s.event_id, s.scraped_at, row_no, t.scraped_at AS details_at, placement, player, title, ruleset
FROM scraped_standings s
LEFT JOIN scraped_tournaments t
    ON t.event_id = s.event_id
    AND t.scraped_at BETWEEN s.scraped_at - INTERVAL 1 HOUR AND s.scraped_at
