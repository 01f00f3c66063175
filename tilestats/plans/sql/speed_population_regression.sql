-- Least squares of log speed on log population.
-- uses: placed_tiles
WITH moments AS (
    SELECT country, year, d_type, count(*) AS n_tiles,
           count(DISTINCT quadkey) >= 3 AND count(DISTINCT people) > 1 AS defined, count(DISTINCT mbps) = 1 AS flat,
           avg(ln(people)) AS x, avg(ln(avg_d_kbps)) AS y,
           var_pop(ln(people)) AS xx, var_pop(ln(avg_d_kbps)) AS yy, covar_pop(ln(people), ln(avg_d_kbps)) AS xy
    FROM placed_tiles
    WHERE avg_d_kbps > 0 AND people > 0
    GROUP BY country, year, d_type
)
SELECT country, year, d_type, n_tiles, CASE WHEN defined THEN if(flat, 0, xy / xx) END AS slope,
       y - slope * x AS intercept, CASE WHEN defined AND NOT flat THEN xy * xy / (xx * yy) END AS r_squared
FROM moments
