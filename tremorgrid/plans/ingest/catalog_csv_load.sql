-- The records of the primary CSV files, and of the fallback files that stand in for a missing one.
WITH chosen AS (
    SELECT file_id, regexp_extract_all(ltrim(body, chr(65279)), '("[^"]*"|[^"\r\n])+') AS lines
    FROM catalog_files
    WHERE folder = 'primary'
       OR folder = 'fallback' AND file_name NOT IN (SELECT file_name FROM catalog_files WHERE folder = 'primary')
),
records AS (
    SELECT file_id, string_split(lines[1], ',') AS header, generate_subscripts(lines, 1) AS line_no,
           regexp_extract_all(',' || unnest(lines), ',(("[^"]*")+|[^,]*)', 1) AS fields
    FROM chosen
),
cells AS (
    SELECT *, nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '') AS text,
           try_cast(regexp_extract(text, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE) AS number,
           try_strptime(replace(regexp_extract(text, '^\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d$'), 'T', ' '),
                        '%Y-%m-%d %H:%M:%S') AS moment
    FROM (SELECT file_id, line_no, unnest(header) AS name, unnest(fields) AS field FROM records WHERE line_no > 1)
)
SELECT file_id,
       any_value(moment) FILTER (name = 'tarih') AS tarih,
       any_value(number) FILTER (name = 'buyukluk' AND isfinite(number)) AS buyukluk,
       any_value(number) FILTER (name = 'derinlik_km' AND isfinite(number)) AS derinlik_km,
       any_value(number) FILTER (name = 'enlem' AND isfinite(number)) AS enlem,
       any_value(number) FILTER (name = 'boylam' AND isfinite(number)) AS boylam,
       any_value(text) FILTER (name = 'yer') AS yer,
       any_value(text) FILTER (name = 'kaynak') AS kaynak
FROM cells
GROUP BY file_id, line_no
