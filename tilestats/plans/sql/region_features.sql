-- Every feature under World and under its own region.
SELECT 'World' AS region, feature_id, name_en AS country, pop_est FROM boundaries
UNION ALL
SELECT region_wb, feature_id, name_en, pop_est FROM boundaries WHERE region_wb IS NOT NULL
