-- Hazard, exposure and insurance gap of each province of the boundary layer.
WITH hazard AS (
    SELECT province_key, coalesce(max(sismik_skor), 0) AS sismik_skor
    FROM {{named_provinces}}
    JOIN {{province_keys}} USING (il)
    LEFT JOIN {{province_seismic_score}} USING (il_adi)
    GROUP BY province_key
)
SELECT province_key, sismik_skor, nufus_2023, maruziyet_skoru, sigorta_acigi_skoru, beklenen_yillik_tazminat,
       (rank() OVER (ORDER BY sismik_skor DESC))::INT AS seismic_rank,
       if(maruziyet_skoru IS NULL, NULL, rank() OVER (ORDER BY maruziyet_skoru DESC NULLS LAST))::INT AS exposure_rank,
       if(sigorta_acigi_skoru IS NULL, NULL, rank() OVER (ORDER BY sigorta_acigi_skoru DESC NULLS LAST))::INT
           AS gap_rank
FROM hazard
LEFT JOIN {{province_exposure_score}} USING (province_key)
LEFT JOIN {{province_insurance_score}} USING (province_key)
