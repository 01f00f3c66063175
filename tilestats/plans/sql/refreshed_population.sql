-- The population table after the grid has been upserted into it.
-- uses: residents, gridded_population
SELECT quadkey,
       CASE WHEN held.quadkey IS NULL THEN 'inserted'
            WHEN grid.quadkey IS NULL THEN 'kept'
            ELSE 'updated' END AS action,
       coalesce(grid.pop_2020, held.pop_2020) AS pop_2020, held.pop_2020 AS old_pop_2020
FROM residents held FULL JOIN gridded_population grid USING (quadkey)
