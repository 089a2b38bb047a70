-- The runs of five or more reports from one place that never pause for more than 6 hours.
WITH marked AS (
    SELECT *, tarih > lag(tarih) OVER (PARTITION BY yer ORDER BY tarih) + INTERVAL 6 HOURS AS after_pause
    FROM {{finite_quakes}}
    WHERE tarih IS NOT NULL AND yer <> ''
)
SELECT yer, min(tarih) AS first_tarih, max(tarih) AS last_tarih, count(*) AS reports, max(buyukluk) AS max_buyukluk
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY yer ORDER BY tarih) AS run FROM marked)
GROUP BY yer, run
HAVING count(*) >= 5
