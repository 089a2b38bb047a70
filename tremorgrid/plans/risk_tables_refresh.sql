-- The row count and control sum of each published table. The built catalogue stands in for the stored one.
WITH kept AS {{kept_feed_records}},
quakes AS (
    SELECT row_number() OVER (ORDER BY feed, response_id, record_no) AS record_id, NULL::TIMESTAMPTZ AS received_at,
           * REPLACE (tarih AT TIME ZONE 'UTC' AS tarih)
    FROM kept
),
stored (name, value) AS (
    SELECT feed, buyukluk FROM kept
    UNION ALL SELECT 'catalog', buyukluk FROM kept
    UNION ALL SELECT 'major_quakes', buyukluk FROM {{catalog_exploration}}
    UNION ALL SELECT 'seismic', sismik_skor FROM {{province_seismic_score}}
    UNION ALL SELECT 'exposure', maruziyet_skoru FROM {{exposure_score}}
    UNION ALL SELECT 'insurance', sigorta_acigi_skoru FROM {{insurance_gap_score}}
)
SELECT output_name, count(name) AS row_count, coalesce(sum(value), 0) AS control_sum
FROM (SELECT unnest(['afad', 'usgs', 'catalog', 'major_quakes', 'seismic', 'exposure', 'insurance']) AS output_name)
LEFT JOIN stored ON name = output_name
GROUP BY output_name
