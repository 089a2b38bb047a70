-- The areas with a gap score of 7 or more in the ten most hazardous provinces.
WITH keys AS {{province_keys}},
hazardous AS (
    SELECT province_key, max(sismik_skor) AS sismik_skor
    FROM (
        SELECT *
        FROM {{province_seismic_score}}
        WHERE sismik_skor IS NOT NULL
        ORDER BY sismik_skor DESC, il_adi
        LIMIT 10
    )
    JOIN {{named_provinces}} USING (il_adi)
    JOIN keys USING (il)
    GROUP BY province_key
),
gaps AS (SELECT area_id, max(sigorta_acigi_skoru) AS sigorta_acigi_skoru FROM {{insurance_gap_score}} GROUP BY area_id)
SELECT area_id, province_key, sismik_skor, maruziyet_skoru, sigorta_acigi_skoru,
       row_number() OVER (PARTITION BY province_key ORDER BY maruziyet_skoru DESC NULLS LAST, area_id) AS rank_no
FROM {{exposure_score}}
JOIN keys USING (il)
JOIN hazardous USING (province_key)
JOIN gaps USING (area_id)
WHERE sigorta_acigi_skoru >= 7
