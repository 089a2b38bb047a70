-- Figures by province, year and size class with all subtotals.
WITH classed AS (
    SELECT *, year(tarih)::VARCHAR AS year_text,
           CASE WHEN buyukluk < 5 THEN 'M4' WHEN buyukluk < 6 THEN 'M5' ELSE 'M6+' END AS class
    FROM {{studied_quakes}}
    JOIN (SELECT record_id, min(il_adi) AS province FROM {{quake_province_assignment}} GROUP BY record_id)
        USING (record_id)
)
SELECT coalesce(province, '*') AS il_adi, coalesce(year_text, '*') AS yil, coalesce(class, '*') AS size_class,
       count(*) AS sayi, count(DISTINCT (kaynak, event_code)) AS events,
       avg(buyukluk) AS ort_buyukluk, max(buyukluk) AS max_buyukluk,
       count(*) FILTER (derinlik_km <= 70) AS shallow, count(*) FILTER (derinlik_km > 70) AS deep
FROM classed
GROUP BY CUBE (province, year_text, class)
HAVING count(*) > 0
