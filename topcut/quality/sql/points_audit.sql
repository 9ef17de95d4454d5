-- uses: classified_appearances, name_matches
SELECT
    era, tier,
    sum(a.earned)::BIGINT AS earned,
    sum(if(n = 0, a.earned, 0))::BIGINT AS lost,
    sum(if(n > 1, a.earned * (n - 1), 0))::BIGINT AS repeated,
    sum(a.earned * n)::BIGINT AS credited
FROM classified_appearances a, (SELECT count(*) AS n FROM name_matches WHERE raw_name = a.raw_name)
WHERE placement <= 8
GROUP BY era, tier
