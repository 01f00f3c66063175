-- Country means by corner and by centre, with the differences between the two sets of tiles.
-- uses: tile_years, containment
WITH means AS (
    SELECT anchor, name_en AS country, year, d_type, list(DISTINCT quadkey) AS tiles,
           coalesce(sum(avg_d_kbps * tests), 0) / nullif(sum(tests), 0) / 1000 AS mbps,
           coalesce(sum(avg_d_kbps * pop_2020), 0) / nullif(sum(pop_2020), 0) / 1000 AS mbps_w
    FROM tile_years JOIN containment USING (quadkey) JOIN boundaries ON id = feature_id
    WHERE layer = 'country' AND name_en IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT country, year, d_type, corner.mbps AS corner_mbps, centre.mbps AS centre_mbps,
       corner.mbps_w AS corner_mbps_w, centre.mbps_w AS centre_mbps_w,
       list_unique(list_concat(corner.tiles, centre.tiles))::BIGINT - coalesce(len(corner.tiles), 0) AS tiles_gained,
       list_unique(list_concat(corner.tiles, centre.tiles))::BIGINT - coalesce(len(centre.tiles), 0) AS tiles_lost
FROM (FROM means WHERE anchor = 'corner') corner
FULL JOIN (FROM means WHERE anchor = 'centre') centre USING (country, year, d_type)
