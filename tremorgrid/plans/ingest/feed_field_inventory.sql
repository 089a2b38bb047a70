-- Every field name that the national service has sent.
SELECT raw_name, clean_name, target,
       count(DISTINCT response_id) AS responses,
       count(DISTINCT (response_id, record_no)) AS records,
       count(*) FILTER (text IS NULL) AS null_values,
       min(fetched_at) AT TIME ZONE 'UTC' AS first_fetched,
       max(fetched_at) AT TIME ZONE 'UTC' AS last_fetched
FROM {{afad_fields}}
GROUP BY raw_name, clean_name, target
