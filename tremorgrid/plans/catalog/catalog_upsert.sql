-- One current row per source event after both feeds are merged into the catalogue.
WITH stored AS {{current_quakes}},
changes AS (
    SELECT *
    FROM {{feed_records}}
    WHERE event_code IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY kaynak, event_code ORDER BY fetched_at DESC, response_id DESC, record_no DESC, feed) = 1
),
applied AS (
    SELECT c.*, if(s.record_id IS NULL, 'inserted', 'updated') AS outcome
    FROM changes c
    LEFT JOIN stored s USING (kaynak, event_code)
    WHERE s.record_id IS NULL OR c.fetched_at > s.received_at
)
SELECT event_code, tarih, buyukluk, derinlik_km, enlem, boylam, yer, kaynak, fetched_at AS as_of, outcome
FROM applied
UNION ALL
SELECT event_code, tarih, buyukluk, derinlik_km, enlem, boylam, yer, kaynak, received_at, 'kept'
FROM stored ANTI JOIN applied USING (kaynak, event_code)
