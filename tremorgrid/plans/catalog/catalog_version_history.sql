-- Each report that differs from its event's report before, and the period until the next such report.
WITH counted AS (
    FROM {{finite_quakes}}
    QUALIFY row_number() OVER (PARTITION BY kaynak, event_code, received_at ORDER BY record_id DESC) = 1
), opening AS (
    SELECT *, row(tarih, buyukluk, derinlik_km, enlem, boylam, yer) AS reading
    FROM counted
    QUALIFY reading IS DISTINCT FROM lag(reading) OVER (PARTITION BY kaynak, event_code ORDER BY received_at)
)
SELECT kaynak, event_code, (row_number() OVER event)::INT AS version_no, record_id, tarih, buyukluk, derinlik_km,
       enlem, boylam, yer, received_at AS valid_from, lead(received_at) OVER event AS valid_to
FROM opening
WINDOW event AS (PARTITION BY kaynak, event_code ORDER BY received_at)
