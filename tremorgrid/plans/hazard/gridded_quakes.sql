-- The studied reports with their tenth-degree cell.
SELECT *, least(floor(boylam * 10), 449)::INT AS cell_x, least(floor(enlem * 10), 429)::INT AS cell_y
FROM {{studied_quakes}}
