-- Each year's rows before and after the reports received from 2025 on are added.
SELECT coalesce(year(tarih), -1)::INT AS yil,
       count(*) FILTER (year(received_at) < 2025) AS rows_before,
       count(*) AS rows_after,
       rows_after > rows_before AS touched,
       max(buyukluk) AS max_buyukluk,
       max(received_at) AS last_received
FROM {{finite_quakes}}
GROUP BY yil
