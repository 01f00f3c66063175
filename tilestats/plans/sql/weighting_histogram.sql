-- Countries per bin of the percentage gap. Each gap is a ratio w / m of integers, so the bins are exact.
-- uses: weighting_impact
WITH ratios AS (
    SELECT region, year, d_type, pct_diff, (mbps_w * 10)::HUGEINT AS w, (mbps * 10)::HUGEINT AS m
    FROM weighting_impact
    WHERE pct_diff IS NOT NULL
), spans AS (
    SELECT region, year, d_type, min(pct_diff) = max(pct_diff) AS flat,
           min(pct_diff) - flat::INT / 2 AS lowest, max(pct_diff) + flat::INT / 2 AS highest,
           arg_min({w: w, m: m}, pct_diff) AS a, arg_max({w: w, m: m}, pct_diff) AS b
    FROM ratios
    GROUP BY region, year, d_type
), counted AS (
    SELECT region, year, d_type, count(*) AS n,
           if(flat, 10, least(20 * (w * a.m - a.w * m) * b.m // ((b.w * a.m - a.w * b.m) * m), 19)) AS bin
    FROM ratios JOIN spans USING (region, year, d_type)
    GROUP BY ALL
)
SELECT region, year, d_type, bin::INT AS bin,
       round(lowest + (highest - lowest) * bin / 20, 11) + 0 AS lo,
       round(lowest + (highest - lowest) * (bin + 1) / 20, 11) + 0 AS hi,
       coalesce(n, 0) AS n
FROM (FROM spans, range(20) bins(bin)) LEFT JOIN counted USING (region, year, d_type, bin)
