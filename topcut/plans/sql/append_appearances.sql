-- uses: load_appearances
SELECT
    event_id,
    count(a.raw_name) AS n_before,
    count(*) FILTER (a.raw_name IS NULL) AS n_added,
    count(*) FILTER (a.raw_name = l.raw_name) AS n_skipped,
    count(*) AS n_after
FROM appearances a FULL JOIN load_appearances l USING (event_id, placement, player_name, raw_name)
GROUP BY ALL
