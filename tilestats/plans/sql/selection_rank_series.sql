-- Ranks by year among the countries of every saved selection.
-- uses: leaderboard, region_countries
WITH entries AS (
    SELECT selection_id, country, leaderboard.year, feature_id, if(weighted, mbps_w, mbps) AS value
    FROM leaderboard JOIN region_countries USING (region, country) JOIN report_selections ON region = region_name
    WHERE d_type = CASE internet_type WHEN 'Fixed Internet' THEN 'fixed' WHEN 'Mobile Internet' THEN 'mobile' END
      AND if(countries IS NULL, position <= 5, list_contains(countries, country))
)
SELECT * EXCLUDE (feature_id),
       row_number() OVER (PARTITION BY selection_id, year ORDER BY value DESC NULLS LAST, feature_id)::INT AS rank,
       year = max(year) OVER (PARTITION BY selection_id) AS is_latest
FROM entries
