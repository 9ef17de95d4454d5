SELECT
    event_id,
    min(event_id) OVER (PARTITION BY results) AS kept_event_id,
    count(*) OVER (PARTITION BY results) AS n_copies,
    len(results) AS n_appearances
FROM (
    SELECT event_id, list_sort(list((placement, player_name, raw_name))) AS results
    FROM appearances GROUP BY event_id
)
QUALIFY n_copies > 1
