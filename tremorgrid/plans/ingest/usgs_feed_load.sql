-- The worldwide service's features as typed records.
WITH collections AS (
    SELECT response_id, json_extract(if(json_valid(body), body, NULL), '$.features[*]') AS items FROM usgs_responses
),
features AS (
    SELECT response_id, generate_subscripts(items, 1)::INT - 1 AS record_no, unnest(items) AS item FROM collections
),
typed AS (
    SELECT *, list_transform(
        json_extract(item, ['$.properties.time', '$.properties.mag', '$.geometry.coordinates[2]',
                            '$.geometry.coordinates[1]', '$.geometry.coordinates[0]']),
        lambda v: if(json_type(v) IN ('DOUBLE', 'BIGINT', 'UBIGINT'), try_cast(v AS DOUBLE), NULL)) AS numbers
    FROM features
)
SELECT response_id, record_no, item ->> '$.id' AS event_code,
       make_timestamp(floor(numbers[1] / 1000)::BIGINT * 1000000) AS tarih,
       numbers[2] AS buyukluk, numbers[3] AS derinlik_km, numbers[4] AS enlem, numbers[5] AS boylam,
       coalesce(item ->> '$.properties.place', '') AS yer, 'USGS' AS kaynak
FROM typed
