-- The 15 largest contributions to the gap between each country's means.
-- uses: placed_tiles, country_means
WITH tiles AS (
    SELECT country, year, d_type, quadkey, mbps, sum(tests) / all_tests AS test_share,
           sum(people) / all_people AS pop_share, (pop_share - test_share) * (mbps - mean) AS pull
    FROM placed_tiles JOIN country_means USING (country, year, d_type)
    WHERE all_tests > 0 AND all_people > 0
    GROUP BY country, year, d_type, quadkey, mbps, all_tests, all_people, mean
)
SELECT * EXCLUDE (pull), if(abs(pull) < 1e-9, 0, pull) AS contribution
FROM tiles
QUALIFY row_number() OVER (PARTITION BY country, year, d_type ORDER BY abs(contribution) DESC, quadkey) <= 15
