-- Population, buildings and exposure per province. Rounding to seven places first makes a near half a half.
WITH keys AS {{province_keys}},
people AS (
    SELECT province_key, sum(nufus_2023)::BIGINT AS nufus_2023 FROM population JOIN keys USING (il) GROUP BY ALL
),
stock AS (
    SELECT province_key, sum(buildings)::DOUBLE AS total,
           weighted_avg(old_share, if(buildings > 0, buildings, NULL)) AS old_mean,
           weighted_avg(resistant_share, if(buildings > 0, buildings, NULL)) AS resistant_mean
    FROM {{finite_buildings}}
    JOIN keys USING (il)
    GROUP BY province_key
)
SELECT province_key, nufus_2023,
       coalesce(total, avg(total) OVER ()) AS bina_sayisi,
       coalesce(old_mean, avg(old_mean) OVER ()) AS eski_bina_orani,
       coalesce(resistant_mean, avg(resistant_mean) OVER ()) AS depreme_dayanikli_oran,
       total + old_mean + resistant_mean IS NULL AS imputed,
       round_even(round(nufus_2023 / nullif(max(nufus_2023) OVER (), 0) * 1000, 7), 0) / 100 AS nufus_skoru,
       round_even(round(eski_bina_orani * 1000, 7), 0) / 100 AS kirilganlik_skoru,
       round_even(round(nufus_skoru * 60 + kirilganlik_skoru * 40, 7), 0) / 100 AS maruziyet_skoru
FROM people
LEFT JOIN stock USING (province_key)
