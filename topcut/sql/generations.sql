SELECT
    species_id,
    1 + len([last FOR last IN [151, 251, 386, 493, 649, 721, 809, 905] IF last < species_id])::INT
        AS gen
FROM species
