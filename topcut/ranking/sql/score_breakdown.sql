-- uses: credits
WITH best_events AS (
    SELECT species_id, raw_name, score, longevity, event_id, sum(earned)::BIGINT AS event_points
    FROM credits
    GROUP BY species_id, raw_name, score, longevity, event_id
    QUALIFY row_number()
        OVER (PARTITION BY species_id, raw_name ORDER BY event_points DESC, event_id) = 1
)
SELECT
    species_id, raw_name, score AS name_score, longevity,
    score / sum(score) OVER (PARTITION BY species_id) AS score_share,
    count(*) OVER (PARTITION BY raw_name) > 1 AS is_shared,
    event_id AS best_event_id,
    event_points AS best_event_points
FROM best_events
