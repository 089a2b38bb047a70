-- The newest report of each source event.
SELECT *
FROM {{finite_quakes}}
QUALIFY row_number() OVER (PARTITION BY kaynak, event_code ORDER BY received_at DESC, record_id DESC) = 1
