-- Raw rows and their tests by quarter and verdict.
WITH checked AS (
    SELECT *, CASE WHEN quadkey IS NULL THEN 'null_key'
                   WHEN NOT regexp_full_match(quadkey, '[0-3]{16}') THEN 'bad_key'
                   WHEN coalesce(tests, 0) = 0 THEN 'no_tests'
                   WHEN (isfinite(avg_d_kbps) AND isfinite(avg_u_kbps) AND isfinite(avg_lat_ms)
                         AND devices IS NOT NULL) IS NOT TRUE THEN 'missing_measure'
                   WHEN row_number() OVER (PARTITION BY speed_tiles) > 1 THEN 'repeat'
                   ELSE 'ok' END AS verdict
    FROM speed_tiles
)
SELECT d_type, year, quarter, verdict, count(*) AS n_rows, coalesce(sum(tests), 0)::BIGINT AS tests
FROM checked
GROUP BY d_type, year, quarter, verdict
