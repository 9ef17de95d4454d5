-- uses: teams
WITH dated AS (
    SELECT date_trunc('month', played_on)::DATE AS month, members
    FROM teams WHERE played_on IS NOT NULL
),
months AS (SELECT month, count(*) AS n_all FROM dated GROUP BY month),
used AS (
    SELECT raw_name, month, count(*) AS n
    FROM (SELECT month, unnest(members) AS raw_name FROM dated) GROUP BY ALL
)
SELECT
    now.raw_name,
    now.month AS month_start,
    now.n AS n_teams,
    max(now.n / n_all) FILTER (m.month = now.month) AS usage_share,
    max(coalesce(past.n, 0) / n_all) FILTER (m.month = now.month - INTERVAL 1 MONTH)
        AS previous_share,
    sum(past.n) / sum(n_all) AS share_12m
FROM used now
JOIN months m ON m.month BETWEEN now.month - INTERVAL 11 MONTH AND now.month
LEFT JOIN used past ON past.raw_name = now.raw_name AND past.month = m.month
GROUP BY now.raw_name, now.month, now.n
