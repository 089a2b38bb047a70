-- The key of every spelling of a province in any table.
WITH spellings AS (
    SELECT il FROM provinces UNION SELECT il FROM population UNION SELECT il FROM building_stock
    UNION SELECT il FROM insurance UNION SELECT il FROM province_aliases UNION SELECT spelling FROM province_aliases
),
folds AS (
    SELECT il, regexp_replace(il, '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g') AS bare,
           lower(translate(bare, 'çğıöşüÇĞİÖŞÜ', 'cgiosuCGIOSU')) AS folded
    FROM spellings
),
aliases AS (
    SELECT odd.folded, min(proper.folded) AS proper
    FROM province_aliases a
    JOIN folds odd ON odd.il = a.spelling
    JOIN folds proper ON proper.il = a.il
    GROUP BY odd.folded
)
SELECT il, coalesce(proper, folded) AS province_key, proper IS NOT NULL AS via_alias
FROM folds
LEFT JOIN aliases USING (folded)
