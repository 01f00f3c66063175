-- Shared ranks, moves and shades, in whole tenths.
-- uses: leaderboard
WITH entries AS (
    SELECT region, year, d_type, unnest(['tests', 'population']) AS metric, country, unnest([mbps, mbps_w]) AS value
    FROM leaderboard
), placed AS (
    SELECT *, (value * 10)::BIGINT AS tenths, row_number() OVER (board ORDER BY value DESC NULLS LAST) AS place,
           (min(value) OVER board * 10)::BIGINT AS lowest, (max(value) OVER board * 10)::BIGINT AS highest
    FROM entries
    WINDOW board AS (PARTITION BY region, year, d_type, metric)
), ranked AS (
    SELECT *, avg(place) FILTER (value IS NOT NULL) OVER (PARTITION BY region, year, d_type, metric, value) AS rank,
           CASE WHEN highest > lowest AND value IS NOT NULL
                THEN least(5 * (tenths - lowest) // (highest - lowest), 4) END AS step
    FROM placed
)
SELECT now.region, now.year, now.d_type, now.metric, now.country, now.value, now.rank,
       coalesce(trunc(earlier.rank - now.rank), 0)::INT AS rank_change,
       CASE sign(rank_change) WHEN 1 THEN 'up' WHEN -1 THEN 'down' ELSE 'same' END AS direction,
       100 * now.tenths / nullif(now.highest, 0) AS pct_of_max,
       CASE WHEN now.place <= 11 THEN now.step ELSE max(now.step) FILTER (now.place = 11) OVER board END::INT AS shade
FROM ranked now
LEFT JOIN ranked earlier ON earlier.year = now.year - 1 AND earlier.region = now.region
    AND earlier.d_type = now.d_type AND earlier.metric = now.metric AND earlier.country = now.country
WINDOW board AS (PARTITION BY now.region, now.year, now.d_type, now.metric)
