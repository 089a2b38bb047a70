-- Per source and year of first receipt, how each event's magnitudes moved, and what that meant for its alert.
WITH events AS (
    SELECT kaynak, year(min(received_at))::INT AS yil,
           first(buyukluk ORDER BY received_at, record_id) AS at_first,
           last(buyukluk ORDER BY received_at, record_id) AS at_last,
           greatest(max(buyukluk) - at_first, at_first - min(buyukluk)) AS furthest,
           bool_or(buyukluk >= 6 AND enlem BETWEEN 35 AND 43 AND boylam BETWEEN 25 AND 45) AS alerted
    FROM {{finite_quakes}}
    WHERE buyukluk BETWEEN 0 AND 9.5
    GROUP BY kaynak, event_code
)
SELECT kaynak, yil, count(*) AS events, count(*) FILTER (furthest > 0) AS revised,
       avg(at_last - at_first) FILTER (furthest > 0) AS mean_change, max(furthest) AS largest_change,
       count(*) FILTER (alerted AND at_last < 6) AS false_alarms,
       count(*) FILTER (alerted AND at_last >= 6 AND at_first < 6) AS late_alarms
FROM events
GROUP BY kaynak, yil
