-- Each source event's newest report, its first magnitude and its number of reports.
SELECT kaynak, event_code, record_id, received_at, tarih, buyukluk, enlem, boylam,
       first_buyukluk, first_received, reports
FROM {{current_quakes}}
JOIN (
    SELECT kaynak, event_code, first(buyukluk ORDER BY received_at, record_id) AS first_buyukluk,
           min(received_at) AS first_received, count(*) AS reports
    FROM {{finite_quakes}}
    GROUP BY kaynak, event_code
) USING (kaynak, event_code)
