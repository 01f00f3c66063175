-- The decile maps' features, classed by fixed speed tiers instead.
-- uses: decile_map
SELECT decile_map.* EXCLUDE (bin, label), tiers.bin, lo::DOUBLE AS lo, hi::DOUBLE AS hi, lo || ' to ' || hi AS label
FROM decile_map
LEFT JOIN (VALUES (0, 0, 10), (1, 10, 25), (2, 25, 50), (3, 50, 100), (4, 100, 250)) tiers (bin, lo, hi)
    ON value <= hi AND (value > lo OR value = 0 AND lo = 0)
