-- uses: teams, classified_appearances, name_matches
WITH eras AS (
    SELECT era, count(*) AS era_teams, avg((placement <= 8)::INT) AS era_rate FROM teams GROUP BY era
),
held AS (
    SELECT DISTINCT event_id, placement, player_name, era, species_id
    FROM classified_appearances JOIN name_matches USING (raw_name)
)
SELECT
    era, species_id,
    count(*) AS n_teams,
    n_teams / era_teams AS usage_share,
    count(*) FILTER (placement <= 8) AS n_top8,
    n_top8 / n_teams AS cut_rate,
    cut_rate / nullif(era_rate, 0) AS cut_lift
FROM held JOIN eras USING (era)
GROUP BY era, species_id, era_teams, era_rate
