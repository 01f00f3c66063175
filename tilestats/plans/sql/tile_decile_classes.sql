-- World deciles of tiles per slice.
-- uses: tile_years
WITH positions AS (
    SELECT *, (len(speeds) - 1) * unnest(range(11)) AS spot
    FROM (SELECT d_type, year, list_sort(list(avg_d_kbps)) AS speeds
          FROM tile_years WHERE avg_d_kbps IS NOT NULL GROUP BY d_type, year)
), edges AS (
    SELECT DISTINCT d_type, year,
           speeds[spot // 10 + 1]
           + coalesce(speeds[spot // 10 + 2] - speeds[spot // 10 + 1], 0) * (spot % 10) / 10 AS lo
    FROM positions
), intervals AS (
    SELECT *, lead(lo) OVER rising AS hi, row_number() OVER rising::INT - 1 AS bin
    FROM edges
    WINDOW rising AS (PARTITION BY d_type, year ORDER BY lo)
)
SELECT t.d_type, t.year, quadkey, avg_d_kbps, bin, lo, hi
FROM tile_years t
LEFT JOIN intervals i
    ON t.d_type = i.d_type AND t.year = i.year AND avg_d_kbps > if(bin = 0, -1, lo) AND avg_d_kbps <= hi
