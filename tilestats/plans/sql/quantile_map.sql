-- The quantile maps with their pop-up text.
-- uses: map_classes
SELECT * EXCLUDE (map_kind),
       coalesce(regexp_replace(printf('%.1f', value), '\.0$', '') || ' Mbps', 'No Data') AS speed_text
FROM map_classes
WHERE map_kind = 'quantile'
