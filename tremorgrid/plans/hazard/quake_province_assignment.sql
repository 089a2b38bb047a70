-- Each located report with the provinces that contain it, or else the nearest.
WITH judged AS (
    SELECT *, bool_or(inside) OVER report AS contained, min(border) OVER report AS shortest
    FROM {{province_distances}}
    WINDOW report AS (PARTITION BY record_id)
)
SELECT DISTINCT record_id, il_adi, 'within' AS method, 0::DOUBLE AS distance_deg FROM judged WHERE inside
UNION ALL
SELECT record_id, min(il_adi), 'nearest', if(shortest <= 1e-9, 0, shortest)
FROM judged
WHERE NOT contained AND border <= shortest + 1e-9
GROUP BY record_id, shortest
