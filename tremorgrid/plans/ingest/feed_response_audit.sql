-- The status and the record counts of every landed answer.
WITH answers AS (
    SELECT *, if(json_valid(body), body, NULL)::JSON AS document
    FROM (SELECT 'afad' AS feed, * FROM afad_responses UNION ALL SELECT 'usgs', * FROM usgs_responses)
),
counted AS (
    SELECT feed, response_id, count(*) AS n, min(tarih) AS first_tarih, max(tarih) AS last_tarih,
           count(*) FILTER (buyukluk IS NULL OR enlem IS NULL OR boylam IS NULL) AS gaps
    FROM {{feed_records}}
    GROUP BY feed, response_id
)
SELECT feed, response_id,
       CASE WHEN body IS NULL OR regexp_full_match(body, '[\s\pZ\x0b\x85]*') THEN 'missing'
            WHEN n > 0 THEN 'ok'
            WHEN if(feed = 'afad', json(document)::VARCHAR = '[]', json_type(document) = 'OBJECT') THEN 'empty'
            ELSE 'malformed'
       END AS status,
       coalesce(n, 0) AS records, coalesce(gaps, 0) AS incomplete, first_tarih, last_tarih,
       if(n > 0, nullif(min(response_id) OVER (PARTITION BY feed, body), response_id), NULL) AS repeat_of
FROM answers
LEFT JOIN counted USING (feed, response_id)
