-- The areas that a join of the three area tables would lose or multiply.
WITH areas AS (
    SELECT area_id,
           area_id IN (SELECT area_id FROM population) AS in_population,
           area_id IN (SELECT area_id FROM building_stock) AS in_buildings,
           (SELECT count(*) FROM insurance i WHERE i.area_id = a.area_id) AS insurance_rows,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM insurance) i WHERE i.area_id = a.area_id) AS insurance_versions
    FROM (SELECT area_id FROM population UNION SELECT area_id FROM building_stock UNION SELECT area_id FROM insurance) a
)
SELECT area_id,
       CASE WHEN NOT in_population THEN 'unknown_area'
            WHEN insurance_versions > 1 THEN 'conflicting'
            WHEN insurance_rows > 1 THEN 'repeated'
            WHEN insurance_rows = 0 THEN 'no_insurance'
       END AS problem,
       in_population, in_buildings, insurance_rows, insurance_versions
FROM areas
WHERE problem IS NOT NULL
