-- The names of each region in order.
-- uses: region_features
SELECT region, country, row_number() OVER (PARTITION BY region ORDER BY country)::INT AS position
FROM (SELECT DISTINCT region, country FROM region_features WHERE country IS NOT NULL)
