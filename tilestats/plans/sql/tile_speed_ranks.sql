-- World ranks of tiles per slice.
-- uses: tile_years
WITH numbered AS (
    SELECT d_type, year, quadkey, avg_d_kbps,
           row_number() OVER (PARTITION BY d_type, year ORDER BY avg_d_kbps DESC NULLS LAST, quadkey) AS rank_ordinal
    FROM tile_years
)
SELECT *,
       avg(rank_ordinal) FILTER (avg_d_kbps IS NOT NULL) OVER (PARTITION BY d_type, year, avg_d_kbps) AS rank_average,
       100 * avg_d_kbps / nullif(max(avg_d_kbps) OVER (PARTITION BY d_type, year), 0) AS pct_of_max
FROM numbered
