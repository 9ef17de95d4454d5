-- uses: teams
WITH subsets AS (
    SELECT era, era_teams, list_filter(members, lambda name, i: (mask >> (i - 1)) & 1 = 1) AS names
    FROM (
        SELECT *, unnest(range(1 << len(members))) AS mask
        FROM (SELECT *, count(*) OVER (PARTITION BY era) AS era_teams FROM teams)
        WHERE era IS NOT NULL
    )
)
SELECT
    era,
    array_to_string(names, '|') AS core,
    len(names)::INT AS core_size,
    count(*) AS n_teams,
    n_teams / era_teams AS support
FROM subsets
WHERE len(names) >= 2
GROUP BY era, era_teams, names
HAVING n_teams >= 5 AND 100 * n_teams >= era_teams
