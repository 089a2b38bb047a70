-- What the catalogue reads back as from CSV.
SELECT record_id, date_trunc('second', tarih) AS tarih, buyukluk, derinlik_km, enlem, boylam,
       nullif(yer, '') AS yer, nullif(kaynak, '') AS kaynak
FROM {{finite_quakes}}
