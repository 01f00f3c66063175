-- The decile maps.
-- uses: map_classes
SELECT * EXCLUDE (map_kind) FROM map_classes WHERE map_kind = 'decile'
