-- Reports per year.
SELECT year(tarih)::INT AS yil, count(*) AS sayi, yil IN (1999, 2023) AS highlighted,
       if(highlighted, yil || chr(10) || '(' || sayi || ' dep.)', NULL) AS label
FROM {{finite_quakes}}
WHERE tarih IS NOT NULL
GROUP BY yil
