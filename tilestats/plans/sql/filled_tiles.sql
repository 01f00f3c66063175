-- Speeds spread outward from the measured tiles, one step at a time.
-- uses: inhabited_slices, tile_positions
WITH RECURSIVE steps AS (
    SELECT 0 AS step, d_type, year, quadkey, tile_x, tile_y, CASE WHEN avg_d_kbps IS NOT NULL THEN 0 END AS hops,
           avg_d_kbps
    FROM inhabited_slices JOIN tile_positions USING (quadkey)
    UNION ALL
    SELECT step + 1, d_type, year, max(quadkey) FILTER (own), tile_x + dx, tile_y + dy,
           coalesce(max(hops) FILTER (own), min(hops) + 1), coalesce(max(avg_d_kbps) FILTER (own), avg(avg_d_kbps))
    FROM steps, (SELECT *, dx = 0 AND dy = 0 AS own FROM range(-1, 2) across(dx), range(-1, 2) down(dy))
    WHERE step < 10
    GROUP BY step, d_type, year, tile_x + dx, tile_y + dy
    HAVING bool_or(own)
)
SELECT d_type, year, quadkey, hops, avg_d_kbps FROM steps WHERE step = 10
