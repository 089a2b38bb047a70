-- The 25 lowest penetrations and the 20 largest gaps.
WITH charts AS (
    SELECT *, unnest(['penetration', 'gap']) AS chart, unnest([penetrasyon_oran, sigorta_acigi_skoru]) AS metric
    FROM {{insurance_gap_score}}
    WHERE penetrasyon_oran IS NOT NULL
)
SELECT chart, (row_number() OVER worst_first)::INT AS rank_no, area_id, il, metric,
       CASE WHEN if(chart = 'gap', metric >= 8, metric < 0.25) THEN 'high'
            WHEN if(chart = 'gap', metric >= 7, metric < 0.35) THEN 'medium'
            ELSE 'low'
       END AS band,
       '%' || trunc(penetrasyon_oran * 100)::BIGINT AS percent_label
FROM charts
WINDOW worst_first AS (PARTITION BY chart ORDER BY if(chart = 'gap', -metric, metric), area_id, penetrasyon_oran, il)
QUALIFY rank_no <= if(chart = 'gap', 20, 25)
