-- The entries of the three filter lists.
-- uses: country_summary, region_countries
SELECT 'year' AS kind, 'World' AS region, year::VARCHAR AS choice,
       row_number() OVER (ORDER BY year)::INT AS position, year = 2023 AS preselected
FROM (SELECT DISTINCT year FROM country_summary)
UNION ALL
SELECT 'region', 'World', region_wb, row_number() OVER (ORDER BY region_wb != 'World', region_wb)::INT, false
FROM (SELECT region_wb FROM boundaries WHERE region_wb IS NOT NULL UNION SELECT 'World')
UNION ALL
SELECT 'country', region, country, position, position <= 5
FROM region_countries
