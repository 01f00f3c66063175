-- Every class of every map with its number of features.
-- uses: map_intervals, map_classes
SELECT map_kind, region, year, d_type, metric, bin, lo / 1000 AS lo, hi / 1000 AS hi, label,
       count(feature_id) AS n_features
FROM map_intervals LEFT JOIN map_classes USING (map_kind, region, year, d_type, metric, bin, label)
GROUP BY ALL
