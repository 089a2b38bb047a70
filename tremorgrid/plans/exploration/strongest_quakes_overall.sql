-- The twenty strongest major reports.
SELECT (row_number() OVER (ORDER BY buyukluk DESC, tarih NULLS LAST, record_id))::INT AS rank_no,
       record_id, tarih, buyukluk, derinlik_km, enlem, boylam, yer, count(*) OVER () AS major_total
FROM {{catalog_exploration}}
QUALIFY rank_no <= 20
