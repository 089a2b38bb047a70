-- The groups of hot cells that touch.
WITH RECURSIVE reports AS {{gridded_quakes}},
hot AS (
    SELECT cell_x, cell_y
    FROM reports
    GROUP BY cell_x, cell_y
    QUALIFY count(*) >= 3 AND count(*) >= 2 * avg(count(*)) OVER ()
),
reached (cell_x, cell_y, seen) AS (
    SELECT cell_x, cell_y, cell_x * 1000 + cell_y FROM hot
    UNION
    SELECT h.cell_x, h.cell_y, seen
    FROM reached r
    JOIN hot h ON abs(h.cell_x - r.cell_x) <= 1 AND abs(h.cell_y - r.cell_y) <= 1
)
SELECT zone_id, count(DISTINCT (cell_x, cell_y))::INT AS cells, count(*) AS sayi, max(buyukluk) AS max_buyukluk,
       avg(boylam) AS centre_boylam, avg(enlem) AS centre_enlem
FROM reports
JOIN (SELECT cell_x, cell_y, min(seen) AS zone_id FROM reached GROUP BY cell_x, cell_y) USING (cell_x, cell_y)
GROUP BY zone_id
