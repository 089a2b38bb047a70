-- The provinces' scores under four limits on the distance of an assigned report.
WITH kept AS (
    SELECT *
    FROM {{quake_province_assignment}}
    JOIN {{finite_quakes}} USING (record_id)
    JOIN (VALUES ('within', -1), ('quarter_degree', 0.25), ('one_degree', 1), ('unlimited', 'inf'::DOUBLE))
        AS scenarios (scenario, farthest) ON method = 'within' OR distance_deg <= farthest + 1e-9
),
scored AS (
    SELECT scenario, il_adi, count(*) AS assigned, count(*) FILTER (method = 'nearest') AS by_nearest,
           count(buyukluk) AS deprem_sayisi, max(buyukluk) AS max_buyukluk, count(*) FILTER (buyukluk >= 5) AS m5_ustu,
           round_even((deprem_sayisi / nullif(max(deprem_sayisi) OVER peers, 0) * 5
                       + max_buyukluk / nullif(max(max_buyukluk) OVER peers, 0) * 3
                       + m5_ustu / nullif(max(m5_ustu) OVER peers, 0) * 2) * 100, 0) / 100 AS sismik_skor
    FROM kept
    GROUP BY scenario, il_adi
    WINDOW peers AS (PARTITION BY scenario)
)
SELECT scenario, il_adi, assigned, by_nearest, deprem_sayisi, sismik_skor,
       if(sismik_skor IS NULL, NULL, rank() OVER (peers ORDER BY sismik_skor DESC NULLS LAST))::INT AS rank_no,
       (count(*) OVER peers)::INT AS provinces_matched
FROM scored
WINDOW peers AS (PARTITION BY scenario)
