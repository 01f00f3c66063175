-- The text rows with their measures as numbers.
WITH parsed AS (
    SELECT file_id, quadkey, [avg_d_kbps, avg_u_kbps, avg_lat_ms, tests, devices] AS texts,
           [try_cast(regexp_extract(text, '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$', 1) AS DOUBLE)
            FOR text IN texts] AS doubles,
           [CASE WHEN isfinite(number) THEN number END FOR number IN doubles] AS numbers
    FROM tile_file_rows
)
SELECT file_id, quadkey, numbers[1] AS avg_d_kbps, numbers[2] AS avg_u_kbps, numbers[3] AS avg_lat_ms,
       numbers[4] AS tests, numbers[5] AS devices, (list_count(texts) - list_count(numbers))::INT AS n_bad
FROM parsed
