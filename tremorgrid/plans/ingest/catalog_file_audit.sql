-- Each CSV file's records, faults and period.
WITH records AS (
    SELECT file_id, string_split(lines[1], ',') AS header, generate_subscripts(lines, 1) AS line_no,
           regexp_extract_all(',' || unnest(lines), ',(("[^"]*")+|[^,]*)', 1) AS fields
    FROM (SELECT file_id, regexp_extract_all(ltrim(body, chr(65279)), '("[^"]*"|[^"\r\n])+') AS lines
          FROM catalog_files)
),
cells AS (
    SELECT *, fields[list_position(header, name)] AS field,
           trim(coalesce(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), ''), ' ') AS text,
           lower(text) IN ('', 'nan') AS missing,
           try_cast(regexp_extract(text, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE) AS number,
           regexp_extract(text, '^(\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d)(?:\.\d+)?(?:Z|([+-])(\d\d):([0-5]\d))?$',
                          ['clock', 'sign', 'hours', 'minutes']) AS t,
           try_strptime(replace(t['clock'], 'T', ' '), '%Y-%m-%d %H:%M:%S')
               - to_minutes((t['sign'] || '1')::INT
                            * (60 * ('0' || t['hours'])::INT + ('0' || t['minutes'])::INT)) AS moment
    FROM records, unnest(['tarih', 'buyukluk', 'derinlik_km', 'enlem', 'boylam']) names(name)
    WHERE line_no > 1
)
SELECT file_id, count(*) FILTER (name = 'tarih') AS records,
       count(*) FILTER (name = 'tarih' AND len(fields) <> len(header)) AS ragged,
       count(*) FILTER (missing) AS missing_values,
       count(*) FILTER (name = 'tarih' AND NOT missing AND moment IS NULL) AS bad_times,
       count(*) FILTER (name <> 'tarih' AND NOT missing AND isfinite(number) IS NOT TRUE) AS bad_numbers,
       min(moment) FILTER (name = 'tarih') AS first_tarih, max(moment) FILTER (name = 'tarih') AS last_tarih
FROM catalog_files LEFT JOIN cells USING (file_id)
GROUP BY file_id
