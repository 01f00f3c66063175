-- Population per tile, null where it is not finite.
SELECT quadkey, CASE WHEN isfinite(pop_2020) THEN pop_2020 END AS pop_2020
FROM population_tiles
