-- The edges of the valid districts, with the number of their polygon and ring.
WITH parts AS (
    SELECT district_id, generate_subscripts(parts, 1) AS part_no, unnest(parts) AS part FROM {{district_polygons}}
),
rings AS (SELECT district_id, part_no, generate_subscripts(part, 1) AS ring_no, unnest(part) AS ring FROM parts)
SELECT district_id, part_no, ring_no, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2, x2 - x1 AS dx, y2 - y1 AS dy
FROM (SELECT district_id, part_no, ring_no, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM rings)
