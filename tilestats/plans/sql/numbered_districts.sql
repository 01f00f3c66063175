-- The district layer by position. An unusable district keeps its place, without a geometry.
-- uses: districts
SELECT row_number() OVER (ORDER BY district_id) - 1 AS feature_id,
       CASE WHEN status = 'ok' THEN 'ok' ELSE 'bad_geometry' END AS status,
       * EXCLUDE (district_id, status)
FROM districts
