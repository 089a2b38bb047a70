-- The records of both services with the time they were fetched.
SELECT 'afad' AS feed, fetched_at AT TIME ZONE 'UTC' AS fetched_at, records.*
FROM {{afad_feed_load}} AS records JOIN afad_responses USING (response_id)
UNION ALL
SELECT 'usgs', fetched_at AT TIME ZONE 'UTC', records.*
FROM {{usgs_feed_load}} AS records JOIN usgs_responses USING (response_id)
