-- For each distinct tile speed of a country, the share of its residents at or below it.
-- uses: placed_tiles
WITH speeds AS (
    SELECT country, year, d_type, mbps, count(*) AS n_tiles, sum(people) AS people
    FROM placed_tiles
    WHERE avg_d_kbps IS NOT NULL AND people > 0
    GROUP BY country, year, d_type, mbps
)
SELECT *, sum(people) OVER (whole ORDER BY mbps) / sum(people) OVER whole AS share,
       coalesce(lead(mbps) OVER (whole ORDER BY mbps) - mbps, 0) AS step
FROM speeds
WINDOW whole AS (PARTITION BY country, year, d_type)
