-- Both means per country and slice, unrounded.
-- uses: placed_tiles
SELECT country, year, d_type, sum(tests) AS all_tests, sum(people) AS all_people,
       sum(mbps * tests) / nullif(sum(tests), 0) AS mean, sum(mbps * people) / nullif(sum(people), 0) AS mean_w
FROM placed_tiles
GROUP BY country, year, d_type
