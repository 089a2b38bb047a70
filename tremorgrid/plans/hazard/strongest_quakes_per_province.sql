-- Each province's three strongest current reports.
SELECT il_adi, (row_number() OVER (PARTITION BY il_adi ORDER BY buyukluk DESC, tarih, record_id))::INT AS rank_no,
       record_id, tarih, buyukluk, yer, method
FROM {{comparable_quakes}}
JOIN {{quake_province_assignment}} USING (record_id)
WHERE buyukluk BETWEEN 4 AND 9.5
QUALIFY rank_no <= 3
