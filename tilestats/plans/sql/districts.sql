-- The district layer, parsed and checked.
WITH objects AS (
    SELECT district_id,
           CASE WHEN json_valid(geojson) THEN CASE WHEN json_type(geojson) = 'OBJECT' THEN geojson END END AS feature
    FROM district_features
), shapes AS (
    SELECT *, CASE feature ->> '$.geometry.type'
                  WHEN 'MultiPolygon' THEN try_cast(feature -> '$.geometry.coordinates' AS DOUBLE[][][][])
                  WHEN 'Polygon' THEN [try_cast(feature -> '$.geometry.coordinates' AS DOUBLE[][][])] END AS parts,
           list_min([coalesce(len(part), 0) FOR part IN parts]) > 0
           AND list_bool_and([len(ring) >= 4 AND ring[1][1:2] = ring[-1][1:2] FOR ring IN flatten(parts)])
           AND list_min([list_count(vertex[1:2]) FOR vertex IN flatten(flatten(parts))]) = 2 AS usable
    FROM objects
)
SELECT district_id,
       CASE WHEN feature IS NULL THEN 'bad_json' WHEN usable THEN 'ok' ELSE 'bad_geometry' END AS status,
       feature ->> '$.properties.NAME_EN' AS name_en,
       feature ->> '$.properties.REGION_WB' AS region_wb,
       try_cast(regexp_extract(feature ->> '$.properties.POP_EST', '^[+-]?\d+$') AS BIGINT) AS pop_est,
       try_cast(feature ->> '$.properties.GDP_MD_EST' AS DOUBLE) AS gdp_md_est,
       try_cast(regexp_extract(feature ->> '$.properties.ISO_N3', '^[+-]?\d+$') AS INT) AS iso_n3,
       feature ->> '$.properties.WB_A3' AS wb_a3,
       CASE WHEN usable THEN [[[vertex[1:2] FOR vertex IN ring] FOR ring IN part] FOR part IN parts] END AS geometry
FROM shapes
