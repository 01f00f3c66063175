-- The Gini coefficient as the integral of F * (1 - F) over speed, divided by the mean.
-- uses: resident_speed_shares
WITH countries AS (
    SELECT country, year, d_type, sum(n_tiles)::BIGINT AS n_tiles, sum(mbps * people) / sum(people) AS mean_mbps,
           sum(share * (1 - share) * step) / nullif(mean_mbps, 0) AS ratio
    FROM resident_speed_shares
    GROUP BY country, year, d_type
)
SELECT * EXCLUDE (ratio), if(ratio < 1e-9, 0, ratio) AS gini FROM countries
