-- The catalogue with NaN and the infinities as null, and with plain UTC times.
SELECT record_id, event_code, yer, kaynak,
       tarih AT TIME ZONE 'UTC' AS tarih,
       received_at AT TIME ZONE 'UTC' AS received_at,
       if(isfinite(buyukluk), buyukluk, NULL) AS buyukluk,
       if(isfinite(derinlik_km), derinlik_km, NULL) AS derinlik_km,
       if(isfinite(enlem), enlem, NULL) AS enlem,
       if(isfinite(boylam), boylam, NULL) AS boylam
FROM quakes
