-- All national reports, and the worldwide ones that have no national counterpart.
WITH pairs AS (SELECT * FROM {{same_quake_pairs}} WHERE afad_buyukluk IS NOT NULL AND usgs_buyukluk IS NOT NULL)
SELECT record_id, kaynak, event_code, tarih, buyukluk, enlem, boylam,
       record_id IN (SELECT afad_id FROM pairs) AS confirmed
FROM {{comparable_quakes}}
WHERE buyukluk IS NOT NULL AND (kaynak = 'AFAD' OR kaynak = 'USGS' AND record_id NOT IN (SELECT usgs_id FROM pairs))
