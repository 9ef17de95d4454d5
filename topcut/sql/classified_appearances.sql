-- uses: classified_tournaments
SELECT
    a.*, t.era, t.tier, t.played_on, t.event_country,
    if(placement > 8, 'other', coalesce(MAP {1: 'winner', 2: 'runner-up'}[placement], 'top8'))
        AS placement_type,
    coalesce(MAP {'world': 5, 'international': 3, 'national': 2}[tier], 1) AS weight,
    MAP {'winner': 7, 'runner-up': 4, 'top8': 1, 'other': 0}[placement_type] AS points,
    weight * points AS earned
FROM appearances a LEFT JOIN classified_tournaments t USING (event_id)
