-- The edges of the provinces' rings, closed and without incomplete vertices.
WITH rings AS (
    SELECT il, il_adi, ring_no, list_filter(ring, lambda v: isfinite(v.x) AND isfinite(v.y)) AS ring
    FROM (SELECT il, il_adi, generate_subscripts(rings, 1) AS ring_no, unnest(rings) AS ring FROM {{named_provinces}})
)
SELECT il, il_adi, ring_no, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2, x2 - x1 AS dx, y2 - y1 AS dy
FROM (SELECT il, il_adi, ring_no, unnest(ring) AS a, unnest(ring[2:] || ring[:1]) AS b FROM rings)
