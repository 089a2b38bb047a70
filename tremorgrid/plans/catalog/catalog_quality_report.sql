-- The catalogue's size, missing values, ranges and outliers.
SELECT count(*) AS row_count,
       count(*) - count(tarih) AS null_tarih,
       count(*) - count(buyukluk) AS null_buyukluk,
       count(*) - count(derinlik_km) AS null_derinlik_km,
       count(*) - count(enlem) AS null_enlem,
       count(*) - count(boylam) AS null_boylam,
       count(*) - count(yer) AS null_yer,
       count(*) - count(kaynak) AS null_kaynak,
       min(buyukluk) AS min_buyukluk, max(buyukluk) AS max_buyukluk,
       min(derinlik_km) AS min_derinlik_km, max(derinlik_km) AS max_derinlik_km,
       min(tarih) AS min_tarih, max(tarih) AS max_tarih,
       count(*) FILTER (derinlik_km > 700) AS deep_outliers,
       count(*) FILTER (buyukluk > 9.5) AS magnitude_outliers,
       deep_outliers + magnitude_outliers > 0 AS warning
FROM {{finite_quakes}}
