-- uses: latest_details, load_tournaments
WITH merged AS (
    FROM load_tournaments
    UNION ALL
    FROM tournaments
    WHERE event_id NOT IN (SELECT event_id FROM load_tournaments)
        AND event_id NOT IN (SELECT event_id FROM latest_details WHERE ruleset = '')
)
SELECT
    m.*,
    CASE
        WHEN t.event_id IS NULL THEN 'inserted'
        WHEN m IS DISTINCT FROM t THEN 'updated'
        ELSE 'unchanged'
    END AS merge_action
FROM merged m LEFT JOIN tournaments t ON m.event_id = t.event_id
