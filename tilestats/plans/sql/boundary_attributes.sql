-- The prepared boundaries without their geometry.
SELECT feature_id, name_en AS country, region_wb, pop_est, gdp_md_est, iso_n3::INT AS iso_n3, wb_a3
FROM boundaries
