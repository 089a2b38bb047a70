-- The insurance list with gap scores and expected annual claims.
SELECT *, round_even((1 - penetrasyon_oran) * 10 * 100, 0) / 100 AS sigorta_acigi_skoru,
       round_even(polife_sayisi * penetrasyon_oran * ort_tazminat_tl, 0) AS beklenen_yillik_tazminat
FROM (SELECT * REPLACE (if(isfinite(penetrasyon_oran), penetrasyon_oran, NULL) AS penetrasyon_oran) FROM insurance)
