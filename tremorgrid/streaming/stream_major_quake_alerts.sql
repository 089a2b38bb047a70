-- The first report of each source event that calls it major, with its province and that province's people.
WITH keys AS {{province_keys}},
inhabitants AS (
    SELECT il_adi, sum(nufus_2023) AS people
    FROM (SELECT DISTINCT il_adi, province_key FROM {{named_provinces}} JOIN keys USING (il))
    JOIN (SELECT province_key, nufus_2023 FROM population JOIN keys USING (il)) USING (province_key)
    GROUP BY il_adi
)
SELECT kaynak, event_code, record_id, received_at, buyukluk,
       floor((epoch_us(received_at) - epoch_us(tarih)) / 1e6)::BIGINT AS delay_seconds,
       il_adi, coalesce(people, 0)::BIGINT AS people
FROM {{finite_quakes}}
LEFT JOIN (SELECT record_id, min(il_adi) AS il_adi FROM {{quake_province_assignment}} GROUP BY record_id)
    USING (record_id)
LEFT JOIN inhabitants USING (il_adi)
WHERE buyukluk BETWEEN 6 AND 9.5 AND enlem BETWEEN 35 AND 43 AND boylam BETWEEN 25 AND 45
QUALIFY row_number() OVER (PARTITION BY kaynak, event_code ORDER BY received_at, record_id) = 1
