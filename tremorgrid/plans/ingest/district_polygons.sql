-- Every district with clean names and, if it is valid, its polygons.
WITH documents AS (SELECT *, if(json_valid(geojson), geojson, NULL)::JSON AS document FROM districts),
parsed AS (
    SELECT *, CASE document ->> '$.type'
                  WHEN 'Polygon' THEN [try_cast(document -> '$.coordinates' AS DOUBLE[][][])]
                  WHEN 'MultiPolygon' THEN try_cast(document -> '$.coordinates' AS DOUBLE[][][][])
              END AS candidate
    FROM documents
)
SELECT district_id,
       regexp_replace(name_1, '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g') AS il,
       regexp_replace(name_2, '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g') AS ilce,
       coalesce(NOT regexp_matches(document ->> '$.coordinates', '"|null|true|false')
                AND list_bool_and(list_transform(flatten(candidate), lambda ring:
                    len(ring) >= 4 AND ring[1][:2] = ring[-1][:2]
                    AND list_min(list_transform(ring, lambda p: len(p))) >= 2)),
                false) AS valid,
       if(valid, candidate, NULL) AS parts
FROM parsed
