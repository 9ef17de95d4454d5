SELECT raw_name, s.*
FROM (SELECT DISTINCT raw_name FROM appearances)
JOIN species s
    ON starts_with(raw_name || ' ', species_name || ' ')
    OR ends_with(' ' || raw_name, ' ' || species_name)
