-- The quality figures of each source and earthquake day.
SELECT kaynak, tarih::DATE AS quake_day, count(*) AS reports,
       count(*) FILTER (buyukluk IS NULL OR enlem IS NULL OR boylam IS NULL) AS incomplete,
       count(*) FILTER (derinlik_km > 700) AS deep_outliers,
       count(*) FILTER (buyukluk > 9.5) AS magnitude_outliers,
       count(*) FILTER (received_at > tarih + INTERVAL 24 HOURS) AS late_reports,
       max(buyukluk) AS max_buyukluk,
       deep_outliers + magnitude_outliers > 0 AS warning
FROM {{finite_quakes}}
WHERE tarih IS NOT NULL
GROUP BY kaynak, quake_day
