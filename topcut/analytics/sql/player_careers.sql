-- uses: classified_appearances
WITH entries AS (
    SELECT
        player_name, played_on,
        min(placement) AS result,
        list(DISTINCT raw_name) AS names,
        row_number() OVER career AS entry_no,
        played_on - lag(played_on) OVER career AS gap,
        lag(names) OVER career AS names_before
    FROM classified_appearances
    WHERE played_on IS NOT NULL
    GROUP BY player_name, event_id, played_on
    WINDOW career AS (PARTITION BY player_name ORDER BY played_on, event_id)
),
streaks AS (
    SELECT
        *,
        entry_no - max(if(result > 8, entry_no, 0)) OVER (PARTITION BY player_name ORDER BY entry_no)
            AS streak
    FROM entries
)
SELECT
    player_name,
    min(played_on) AS first_date,
    max(played_on) AS last_date,
    count(*) AS n_events,
    count(*) FILTER (result <= 8) AS n_top8,
    max(streak) AS longest_streak,
    max(gap)::INT AS longest_gap_days,
    avg(len(list_intersect(names, names_before))) FILTER (entry_no > 1) AS mean_kept
FROM streaks
GROUP BY player_name
