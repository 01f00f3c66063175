-- Speed quantiles over residents.
-- uses: resident_speed_shares
SELECT country, year, d_type, sum(people) AS population,
       min(mbps) FILTER (share > 0.1 - 1e-12) AS p10_mbps,
       min(mbps) FILTER (share > 0.5 - 1e-12) AS p50_mbps,
       min(mbps) FILTER (share > 0.9 - 1e-12) AS p90_mbps
FROM resident_speed_shares
GROUP BY country, year, d_type
