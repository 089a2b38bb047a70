-- Each province's earthquake statistics and hazard score.
WITH statistics AS (
    SELECT il_adi, count(buyukluk) AS deprem_sayisi, avg(buyukluk) AS ort_buyukluk, max(buyukluk) AS max_buyukluk,
           avg(derinlik_km) AS ort_derinlik,
           count(*) FILTER (buyukluk >= 5) AS m5_ustu, count(*) FILTER (buyukluk >= 6) AS m6_ustu
    FROM {{quake_province_assignment}}
    JOIN {{finite_quakes}} USING (record_id)
    GROUP BY il_adi
)
SELECT *,
       round_even((deprem_sayisi / nullif(max(deprem_sayisi) OVER peers, 0) * 5
                   + max_buyukluk / nullif(max(max_buyukluk) OVER peers, 0) * 3
                   + m5_ustu / nullif(max(m5_ustu) OVER peers, 0) * 2) * 100, 0) / 100 AS sismik_skor
FROM statistics
WINDOW peers AS ()
