-- Each district's validity, size, extent and area.
WITH rings AS (
    SELECT district_id, count(*) + 1 AS vertices,
           min(x1) AS min_x, max(x1) AS max_x, min(y1) AS min_y, max(y1) AS max_y,
           if(ring_no = 1, 1, -1) * abs(sum((x1 + x2) * dy)) / 2 AS area
    FROM {{district_edges}}
    GROUP BY district_id, part_no, ring_no
)
SELECT district_id, il, ilce, valid, any_value(len(parts))::INT AS polygons, nullif(count(area), 0)::INT AS rings,
       sum(vertices)::INT AS vertices,
       min(min_x) AS min_x, max(max_x) AS max_x, min(min_y) AS min_y, max(max_y) AS max_y,
       sum(area) AS area_deg2
FROM {{district_polygons}}
LEFT JOIN rings USING (district_id)
GROUP BY district_id, il, ilce, valid
