-- Fixed against mobile on the tiles that have both.
-- uses: placed_tiles
SELECT country, year, count(*) AS n_tiles, sum(people) AS population,
       sum(fixed.mbps * people) / population AS fixed_mbps_w, sum(mobile.mbps * people) / population AS mobile_mbps_w,
       coalesce(sum(people) FILTER (mobile.avg_d_kbps > fixed.avg_d_kbps), 0) / population AS mobile_faster_share
FROM placed_tiles fixed JOIN placed_tiles mobile USING (country, year, quadkey, feature_id, people)
WHERE fixed.d_type = 'fixed' AND mobile.d_type = 'mobile' AND people > 0
  AND fixed.avg_d_kbps IS NOT NULL AND mobile.avg_d_kbps IS NOT NULL
GROUP BY country, year
