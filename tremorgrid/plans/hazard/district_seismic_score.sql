-- Each valid district's earthquake statistics and hazard score.
WITH judged AS (
    SELECT *, bool_or(inside) OVER report AS contained, min(border) OVER report AS shortest
    FROM {{district_distances}}
    WINDOW report AS (PARTITION BY record_id)
),
assigned AS (
    SELECT record_id, district_id
    FROM judged
    WHERE inside OR NOT contained AND border <= shortest + 1e-9
    QUALIFY contained OR district_id = min(district_id) OVER (PARTITION BY record_id)
),
statistics AS (
    SELECT district_id, il, count(buyukluk) AS deprem_sayisi, max(buyukluk) AS max_buyukluk,
           count(*) FILTER (buyukluk >= 5) AS m5_ustu
    FROM {{district_polygons}}
    LEFT JOIN (assigned JOIN {{finite_quakes}} USING (record_id)) USING (district_id)
    WHERE valid
    GROUP BY district_id, il
)
SELECT *, if(deprem_sayisi = 0, 0,
       round_even((deprem_sayisi / nullif(max(deprem_sayisi) OVER peers, 0) * 5
                   + max_buyukluk / nullif(max(max_buyukluk) OVER peers, 0) * 3
                   + m5_ustu / nullif(max(m5_ustu) OVER peers, 0) * 2) * 100, 0) / 100) AS sismik_skor
FROM statistics
WINDOW peers AS ()
