-- The combined catalogue.
SELECT tarih, buyukluk, derinlik_km, enlem, boylam, yer, kaynak
FROM {{kept_feed_records}}
