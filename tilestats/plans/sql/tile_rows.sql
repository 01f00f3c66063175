-- Raw rows that have a key, cut to zoom 13, with NaN and infinite measures as null.
SELECT d_type, year, quarter, left(quadkey, 13) AS quadkey,
       CASE WHEN isfinite(avg_d_kbps) THEN avg_d_kbps END AS avg_d_kbps,
       CASE WHEN isfinite(avg_u_kbps) THEN avg_u_kbps END AS avg_u_kbps,
       CASE WHEN isfinite(avg_lat_ms) THEN avg_lat_ms END AS avg_lat_ms,
       tests, devices, received_at
FROM speed_tiles
WHERE quadkey IS NOT NULL
