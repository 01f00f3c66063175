-- The gap between the two means, in whole tenths.
-- uses: leaderboard
WITH gaps AS (
    SELECT *, (mbps_w * 10)::BIGINT - (mbps * 10)::BIGINT AS gap FROM leaderboard
), marked AS (
    SELECT *, 100 * gap / nullif((mbps * 10)::BIGINT, 0) AS pct_diff,
           row_number() OVER (board ORDER BY abs(gap) DESC NULLS LAST, feature_id) <= 15 AS is_top,
           greatest(max(mbps) OVER board, max(mbps_w) OVER board) AS axis_max
    FROM gaps
    WINDOW board AS (PARTITION BY region, year, d_type)
)
SELECT region, year, d_type, country, mbps, mbps_w, abs(gap) / 10 AS deviation, pct_diff, is_top,
       CASE WHEN is_top THEN country || if(gap < 0, ' (-', ' (') || round_even(abs(pct_diff), 0)::BIGINT || '%)'
       END AS label,
       axis_max
FROM marked
