-- The twenty most exposed areas and the mean of all.
SELECT (row_number() OVER (ORDER BY maruziyet_skoru DESC, area_id))::INT AS rank_no,
       (least(count(*) OVER (), 20) - rank_no)::INT AS bar_no,
       area_id, il, maruziyet_skoru,
       il IN ('Velmana', 'İrdovışka', 'Çavröze', 'Zornuğa') AS highlighted,
       avg(maruziyet_skoru) OVER () AS mean_score
FROM {{exposure_score}}
WHERE maruziyet_skoru IS NOT NULL
QUALIFY rank_no <= 20
