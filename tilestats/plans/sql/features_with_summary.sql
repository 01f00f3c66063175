-- Features and summary rows side by side.
-- uses: boundary_attributes, country_summary
SELECT feature_id, year, d_type, country, region_wb, pop_est,
       CASE d_type WHEN 'fixed' THEN 'Fixed Internet' WHEN 'mobile' THEN 'Mobile Internet' END AS internet_type,
       avg_d_mbps, avg_d_mbps_w, k_tests
FROM boundary_attributes FULL JOIN country_summary USING (country)
