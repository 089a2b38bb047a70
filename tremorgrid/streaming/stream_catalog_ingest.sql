-- The distinct records of both services that belong in the catalogue.
SELECT DISTINCT event_code, tarih, buyukluk, derinlik_km, enlem, boylam, yer, kaynak
FROM {{kept_feed_records}}
