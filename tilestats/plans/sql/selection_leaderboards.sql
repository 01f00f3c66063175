-- The leaderboard of every saved selection.
-- uses: leaderboard
SELECT selection_id, country, rank, mbps, rank_w, mbps_w, rank_shift, tests_per_1000
FROM report_selections JOIN leaderboard USING (year)
WHERE region = region_name
  AND d_type = CASE internet_type WHEN 'Fixed Internet' THEN 'fixed' WHEN 'Mobile Internet' THEN 'mobile' END
  AND (top_n = 'All' OR top_n = 'Top 10' AND rank <= 10)
