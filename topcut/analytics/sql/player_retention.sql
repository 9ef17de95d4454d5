-- uses: teams
WITH active AS (
    SELECT DISTINCT
        player_name,
        year(played_on)::INT AS active_year,
        min(active_year) OVER (PARTITION BY player_name) AS cohort_year
    FROM teams WHERE played_on IS NOT NULL
),
cohorts AS (SELECT cohort_year, count(DISTINCT player_name) AS cohort_size FROM active GROUP BY ALL)
SELECT
    cohort_year,
    active_year - cohort_year AS years_later,
    count(*) AS n_active,
    cohort_size,
    n_active / cohort_size AS retention
FROM active JOIN cohorts USING (cohort_year)
GROUP BY cohort_year, active_year, cohort_size
