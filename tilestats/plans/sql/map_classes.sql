-- The class of every feature on every map.
-- uses: map_values, map_intervals
SELECT v.* EXCLUDE (copies), bin, label
FROM map_values v
LEFT JOIN map_intervals i
    ON v.map_kind = i.map_kind AND v.region = i.region AND v.year = i.year AND v.d_type = i.d_type
    AND v.metric = i.metric AND (value * 1000)::BIGINT BETWEEN lo + (NOT is_lowest)::INT AND hi
