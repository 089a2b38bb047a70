-- Each table's spellings with their key and the boundary layer's name.
WITH keys AS {{province_keys}},
names AS (
    SELECT 'provinces' AS source_table, il FROM provinces
    UNION ALL SELECT 'population', il FROM population
    UNION ALL SELECT 'building_stock', il FROM building_stock
    UNION ALL SELECT 'insurance', il FROM insurance
),
boundaries AS (
    SELECT province_key, min(il_adi) AS il_adi FROM {{named_provinces}} JOIN keys USING (il) GROUP BY province_key
)
SELECT source_table, il, count(*) AS row_count, province_key, via_alias, il_adi
FROM names
JOIN keys USING (il)
LEFT JOIN boundaries USING (province_key)
GROUP BY ALL
