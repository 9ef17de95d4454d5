SELECT
    to_timestamp((floor(epoch(scraped_at) / 21600) - steps_back) * 21600) AS window_start,
    raw_name,
    count(DISTINCT (event_id, scraped_at, row_no)) AS n_teams,
    row_number() OVER (PARTITION BY window_start ORDER BY n_teams DESC, raw_name)::INT AS usage_rank
FROM (SELECT *, unnest(team) AS raw_name FROM scraped_standings), range(4) AS r(steps_back)
WHERE raw_name <> ''
GROUP BY window_start, raw_name
QUALIFY usage_rank <= 20
