-- Cover, gap score and expected claims per province. Rounding to seven places first makes a near half a half.
WITH figures AS (
    SELECT province_key, sum(i.polife_sayisi)::BIGINT AS polife_sayisi,
           sum(i.polife_sayisi) / sum(i.polife_sayisi / i.penetrasyon_oran) AS penetrasyon_oran,
           weighted_avg(i.ort_tazminat_tl::DOUBLE, i.polife_sayisi) AS ort_tazminat_tl
    FROM (
        SELECT DISTINCT * FROM insurance WHERE polife_sayisi > 0 AND penetrasyon_oran > 0 AND isfinite(penetrasyon_oran)
    ) i
    JOIN {{province_keys}} USING (il)
    GROUP BY province_key
)
SELECT *, round_even(round((1 - penetrasyon_oran) * 1000, 7), 0) / 100 AS sigorta_acigi_skoru,
       polife_sayisi * penetrasyon_oran * ort_tazminat_tl AS beklenen_yillik_tazminat
FROM figures
