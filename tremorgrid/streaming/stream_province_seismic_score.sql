-- The provinces' scores with the time of their latest report.
SELECT *
FROM {{province_seismic_score}}
JOIN (
    SELECT il_adi, max(received_at) AS last_received
    FROM {{quake_province_assignment}}
    JOIN {{finite_quakes}} USING (record_id)
    GROUP BY il_adi
) USING (il_adi)
