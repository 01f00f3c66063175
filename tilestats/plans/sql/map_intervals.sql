-- The classes of every map, with their bounds in whole thousandths.
-- uses: map_values
WITH sorted AS (
    SELECT map_kind, region, year, d_type, metric,
           list_sort(flatten(list(repeat([(value * 10)::BIGINT], copies)))) AS tenths
    FROM map_values
    WHERE value IS NOT NULL
    GROUP BY map_kind, region, year, d_type, metric
), positions AS (
    SELECT *, (len(tenths) - 1) * unnest(CASE map_kind WHEN 'decile' THEN range(0, 101, 10)
                                                       ELSE [0, 10, 20, 40, 60, 70, 80, 90, 95, 100] END) AS spot
    FROM sorted
), edges AS (
    SELECT DISTINCT map_kind, region, year, d_type, metric,
           tenths[spot // 100 + 1] * (100 - spot % 100) + coalesce(tenths[spot // 100 + 2], 0) * (spot % 100) AS lo
    FROM positions
)
SELECT *, lead(lo) OVER rising AS hi, row_number() OVER rising = 1 AS is_lowest,
       (row_number() OVER rising - (map_kind = 'decile')::INT)::INT AS bin,
       format(CASE map_kind WHEN 'decile' THEN '{} to {}' ELSE '{}-{} Mbps' END,
              round_even(lo / 1000, 0)::BIGINT, round_even(lead(lo) OVER rising / 1000, 0)::BIGINT) AS label
FROM edges
WINDOW rising AS (PARTITION BY map_kind, region, year, d_type, metric ORDER BY lo)
QUALIFY hi IS NOT NULL
