-- The published list of major earthquakes.
SELECT record_id, tarih, buyukluk, derinlik_km, kaynak, enlem, boylam, yer, year(tarih)::INT AS yil
FROM {{finite_quakes}}
WHERE buyukluk >= 6
