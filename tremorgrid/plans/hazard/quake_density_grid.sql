-- Every cell's count and its yearly rate, smoothed over the square of cells around it.
WITH cells AS (
    SELECT cell_x, cell_y, count(record_id) AS sayi, max(buyukluk) AS max_buyukluk
    FROM (SELECT range::INT AS cell_x, unnest(range(350, 430))::INT AS cell_y FROM range(250, 450))
    LEFT JOIN {{gridded_quakes}} USING (cell_x, cell_y)
    GROUP BY cell_x, cell_y
),
around AS (SELECT *, unnest(range(-5, 6)) AS dy FROM (SELECT *, unnest(range(-5, 6)) AS dx FROM cells))
SELECT a.cell_x, a.cell_y, a.sayi, a.max_buyukluk,
       sum(n.sayi * exp(-(dx * dx + dy * dy) / 8)) / sum(exp(-(dx * dx + dy * dy) / 8)) / 35 AS smoothed_rate
FROM around a
JOIN cells n ON n.cell_x = a.cell_x + dx AND n.cell_y = a.cell_y + dy
GROUP BY a.cell_x, a.cell_y, a.sayi, a.max_buyukluk
