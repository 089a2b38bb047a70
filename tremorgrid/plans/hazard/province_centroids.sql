-- Each province's area, centroid and border length. A ring inside an odd number of others counts negatively.
WITH edges AS (SELECT *, x1 * dy - y1 * dx AS wedge FROM {{province_edges}}),
rings AS (
    SELECT il, ring_no, abs(sum(wedge)) / 2 AS area, sum(sqrt(dx * dx + dy * dy)) AS border,
           sign(sum(wedge)) * sum((x1 + x2) * wedge) / 6 AS moment_x,
           sign(sum(wedge)) * sum((y1 + y2) * wedge) / 6 AS moment_y,
           arg_max({'x': x1 + dx / 2, 'y': y1 + dy / 2}, dx * dx + dy * dy) AS probe
    FROM edges
    GROUP BY il, ring_no
),
signed AS (
    SELECT *, pow(-1, (
        SELECT count(*)
        FROM edges e
        WHERE e.il = r.il AND e.ring_no <> r.ring_no AND (y1 > r.probe.y) <> (y2 > r.probe.y)
          AND r.probe.x < x1 + (r.probe.y - y1) * dx / nullif(dy, 0))) AS sense
    FROM rings r
)
SELECT il, il_adi, coalesce(sum(sense * area), 0) AS area_deg2,
       sum(sense * moment_x) / nullif(area_deg2, 0) AS centroid_x,
       sum(sense * moment_y) / nullif(area_deg2, 0) AS centroid_y,
       coalesce(sum(border), 0) AS border_deg
FROM {{named_provinces}}
LEFT JOIN signed USING (il)
GROUP BY il, il_adi
