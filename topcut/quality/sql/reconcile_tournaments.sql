-- uses: teams
WITH results AS (
    SELECT
        event_id,
        count(*) AS n,
        coalesce(list(player_name) FILTER (placement = 1), []) AS winners
    FROM teams GROUP BY ALL
)
SELECT
    event_id,
    CASE WHEN t.event_id IS NULL THEN 'orphan' WHEN n IS NULL THEN 'no_results' ELSE 'linked' END
        AS status,
    coalesce(n, 0) AS n_teams,
    coalesce(len(winners), 0) AS n_winners,
    list_contains(winners, winner) AS winner_agrees,
    num_players >= n AS count_plausible
FROM tournaments t FULL JOIN results USING (event_id)
