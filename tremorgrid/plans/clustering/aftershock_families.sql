-- Each independent earthquake that has aftershocks, with all its descendants.
WITH RECURSIVE links AS (SELECT * FROM {{catalog_declustering}} JOIN {{finite_quakes}} USING (record_id)),
family AS (
    SELECT record_id AS root_id, buyukluk AS root_magnitude, record_id, 0 AS steps FROM links WHERE independent
    UNION ALL
    SELECT root_id, root_magnitude, child.record_id, steps + 1
    FROM family
    JOIN links child ON child.mainshock_id = family.record_id
)
SELECT root_id, root_magnitude AS buyukluk, count(*) AS aftershocks, count(*) FILTER (steps = 1) AS direct,
       max(steps) AS generations, max(links.buyukluk) AS largest_aftershock, max(tarih) AS last_tarih
FROM family
JOIN links USING (record_id)
WHERE steps > 0
GROUP BY root_id, root_magnitude
