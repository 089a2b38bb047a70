-- Each area's building figures, filled with means, and its exposure scores.
SELECT area_id, p.il, nufus_2023,
       coalesce(buildings, avg(buildings) OVER ()) AS bina_sayisi,
       coalesce(old_share, avg(old_share) OVER ()) AS eski_bina_orani,
       coalesce(resistant_share, avg(resistant_share) OVER ()) AS depreme_dayanikli_oran,
       buildings + old_share + resistant_share IS NULL AS imputed,
       round_even(nufus_2023 / nullif(max(nufus_2023) OVER (), 0) * 10 * 100, 0) / 100 AS nufus_skoru,
       round_even(eski_bina_orani * 10 * 100, 0) / 100 AS kirilganlik_skoru,
       round_even((nufus_skoru * 0.6 + kirilganlik_skoru * 0.4) * 100, 0) / 100 AS maruziyet_skoru
FROM population p
LEFT JOIN {{finite_buildings}} USING (area_id)
