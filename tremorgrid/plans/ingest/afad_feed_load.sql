-- The national service's objects as typed records.
WITH firsts AS (
    SELECT *,
           try_cast(regexp_extract(text, '^[\s\pZ]*(-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?)[\s\pZ]*$', 1) AS DOUBLE)
               AS number,
           try_strptime(replace(regexp_extract(text, '^(\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d)(\.\d+)?$', 1), 'T', ' '),
                        '%Y-%m-%d %H:%M:%S') AS moment
    FROM {{afad_fields}}
    QUALIFY row_number() OVER (PARTITION BY response_id, record_no, target ORDER BY place) = 1
)
SELECT response_id, record_no,
       any_value(text) FILTER (target = 'event_code') AS event_code,
       any_value(moment) FILTER (target = 'tarih') AS tarih,
       any_value(number) FILTER (target = 'buyukluk' AND isfinite(number)) AS buyukluk,
       any_value(number) FILTER (target = 'derinlik_km' AND isfinite(number)) AS derinlik_km,
       any_value(number) FILTER (target = 'enlem' AND isfinite(number)) AS enlem,
       any_value(number) FILTER (target = 'boylam' AND isfinite(number)) AS boylam,
       any_value(text) FILTER (target = 'yer') AS yer,
       coalesce(any_value(text) FILTER (target = 'kaynak'), 'AFAD') AS kaynak
FROM {{afad_objects}}
LEFT JOIN firsts USING (response_id, record_no)
GROUP BY response_id, record_no
