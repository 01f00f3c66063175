-- Yearly tiles at zooms 1 to 13, with everyone who lives under them.
-- uses: tile_rows, residents
WITH speeds AS (
    SELECT zoom::INT AS zoom, d_type, year, left(quadkey, zoom) AS quadkey,
           coalesce(sum(avg_d_kbps * tests), 0) / nullif(sum(tests), 0) AS avg_d_kbps,
           coalesce(sum(avg_u_kbps * tests), 0) / nullif(sum(tests), 0) AS avg_u_kbps,
           coalesce(sum(avg_lat_ms * tests), 0) / nullif(sum(tests), 0) AS avg_lat_ms,
           coalesce(sum(tests), 0)::BIGINT AS tests,
           coalesce(sum(devices), 0)::BIGINT AS devices
    FROM tile_rows, range(1, 14) zooms(zoom)
    WHERE regexp_full_match(tile_rows.quadkey, '[0-3]{13}')
    GROUP BY 1, 2, 3, 4
), people AS (
    SELECT left(quadkey, zoom) AS quadkey, sum(pop_2020) AS pop_2020
    FROM residents, range(1, 14) zooms(zoom)
    GROUP BY 1
)
SELECT * FROM speeds LEFT JOIN people USING (quadkey)
