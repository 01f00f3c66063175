-- Tiles, tests and residents per country in 20 bins of speed.
-- uses: placed_tiles
WITH spans AS (
    SELECT country, year, d_type, (min(avg_d_kbps) = max(avg_d_kbps))::INT / 2 AS widening,
           min(avg_d_kbps) - widening AS lowest, max(avg_d_kbps) + widening AS highest
    FROM placed_tiles
    WHERE avg_d_kbps IS NOT NULL
    GROUP BY country, year, d_type
), binned AS (
    SELECT country, year, d_type, quadkey, tests, people,
           least(floor(round(20 * (avg_d_kbps - lowest) / (highest - lowest), 11)), 19)::INT AS bin
    FROM placed_tiles JOIN spans USING (country, year, d_type)
    WHERE avg_d_kbps IS NOT NULL
)
SELECT country, year, d_type, bin::INT AS bin,
       lowest + (highest - lowest) * bin / 20 AS lo, lowest + (highest - lowest) * (bin + 1) / 20 AS hi,
       count(quadkey) AS n_tiles, coalesce(sum(tests), 0)::BIGINT AS tests, coalesce(sum(people), 0) AS population
FROM (FROM spans, range(20) bins(bin)) LEFT JOIN binned USING (country, year, d_type, bin)
GROUP BY 1, 2, 3, 4, 5, 6
