-- For every located report and every valid district that may be nearest:
-- the distance to its border, and whether the report lies inside.
WITH edges AS {{district_edges}},
boxes AS (
    SELECT district_id, min(x1) AS west, max(x1) AS east, min(y1) AS south, max(y1) AS north, arg_min(y1, x1) AS west_y
    FROM edges
    GROUP BY district_id
),
nearby AS (
    SELECT record_id, boylam AS x, enlem AS y, district_id
    FROM quakes, boxes
    WHERE isfinite(x) AND isfinite(y)
    QUALIFY greatest(west - x, x - east, south - y, y - north)
        <= min(sqrt((x - west) * (x - west) + (y - west_y) * (y - west_y))) OVER (PARTITION BY record_id) + 0.01
)
SELECT record_id, district_id,
       sqrt(min(CASE
           WHEN (x - x1) * dx + (y - y1) * dy <= 0 THEN (x - x1) * (x - x1) + (y - y1) * (y - y1)
           WHEN (x - x2) * dx + (y - y2) * dy >= 0 THEN (x - x2) * (x - x2) + (y - y2) * (y - y2)
           ELSE pow((x - x1) * dy - (y - y1) * dx, 2) / (dx * dx + dy * dy)
       END)) AS border,
       border > 1e-9 AND count(*) FILTER (
           (y1 > y) <> (y2 > y) AND x < x1 + (y - y1) * dx / nullif(dy, 0)) % 2 = 1 AS inside
FROM nearby
JOIN edges USING (district_id)
GROUP BY record_id, district_id
