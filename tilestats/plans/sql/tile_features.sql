-- The country features that contain each tile's corner.
-- uses: containment
SELECT quadkey, feature_id, name_en AS country, region_wb
FROM containment JOIN boundaries ON id = feature_id
WHERE layer = 'country' AND anchor = 'corner'
