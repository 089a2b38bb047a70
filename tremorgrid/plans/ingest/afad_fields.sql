-- Every field of the national service's objects, with the column it fills.
SELECT response_id, fetched_at, record_no, field.id AS place, field.key AS raw_name, field.value ->> '$' AS text,
       regexp_replace(regexp_replace(lower(field.key), '(?s)\(.*\)', ''),
                      '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g') AS clean_name,
       CASE WHEN clean_name = 'eventid' THEN 'event_code'
            WHEN clean_name IN ('tarih', 'tarih_ts', 'date', 'zaman') THEN 'tarih'
            WHEN clean_name IN ('büyüklük', 'buyukluk', 'mag', 'magnitude') THEN 'buyukluk'
            WHEN clean_name IN ('derinlik', 'derinlik_km', 'depth') THEN 'derinlik_km'
            WHEN clean_name IN ('enlem', 'lat', 'latitude') THEN 'enlem'
            WHEN clean_name IN ('boylam', 'lon', 'longitude') THEN 'boylam'
            WHEN clean_name IN ('yer', 'location', 'place') THEN 'yer'
            WHEN clean_name = 'kaynak' THEN 'kaynak'
       END AS target
FROM {{afad_objects}}, json_each(item) AS field
