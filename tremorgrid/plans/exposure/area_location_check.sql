-- Whether each area lies in the province that it is listed under.
WITH keys AS {{province_keys}},
measured AS (
    SELECT area_id, e.il,
           sqrt(min(CASE
               WHEN (x - x1) * dx + (y - y1) * dy <= 0 THEN (x - x1) * (x - x1) + (y - y1) * (y - y1)
               WHEN (x - x2) * dx + (y - y2) * dy >= 0 THEN (x - x2) * (x - x2) + (y - y2) * (y - y2)
               ELSE pow((x - x1) * dy - (y - y1) * dx, 2) / (dx * dx + dy * dy)
           END)) AS border,
           border > 1e-9 AND count(*) FILTER (
               (y1 > y) <> (y2 > y) AND x < x1 + (y - y1) * dx / nullif(dy, 0)) % 2 = 1 AS inside
    FROM (SELECT area_id, boylam AS x, enlem AS y FROM population), {{province_edges}} e
    WHERE isfinite(x) AND isfinite(y)
    GROUP BY area_id, e.il
),
found AS (
    SELECT area_id, list(province_key) AS holders FROM measured JOIN keys USING (il) WHERE inside GROUP BY area_id
)
SELECT area_id, province_key,
       CASE WHEN NOT coalesce(isfinite(boylam) AND isfinite(enlem), false) THEN 'no_location'
            WHEN holders IS NULL THEN 'outside'
            WHEN list_contains(holders, province_key) THEN 'match'
            ELSE 'mismatch'
       END AS verdict,
       if(verdict = 'match', province_key, list_min(holders)) AS found_key
FROM population
JOIN keys USING (il)
LEFT JOIN found USING (area_id)
