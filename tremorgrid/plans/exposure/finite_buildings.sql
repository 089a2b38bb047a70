-- The building stock with NaN and the infinities as null.
SELECT area_id, il, bina_sayisi AS buildings,
       if(isfinite(eski_bina_orani), eski_bina_orani, NULL) AS old_share,
       if(isfinite(depreme_dayanikli_oran), depreme_dayanikli_oran, NULL) AS resistant_share
FROM building_stock
