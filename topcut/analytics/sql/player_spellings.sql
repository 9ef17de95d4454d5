-- uses: teams
SELECT
    player_name,
    trim(regexp_replace(lower(nfc_normalize(player_name)), '[ \t\n\r\xA0]+', ' ', 'g'), ' ')
        AS normal_name,
    first(player_name) OVER (PARTITION BY normal_name ORDER BY count(*) DESC, player_name)
        AS preferred_name,
    count(*) AS n_teams,
    count(*) OVER (PARTITION BY normal_name) AS n_spellings
FROM teams
GROUP BY player_name
