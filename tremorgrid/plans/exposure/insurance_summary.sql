-- The extremes and the mean of penetration, and the number of policies.
WITH rows AS {{insurance_gap_score}},
lowest AS (SELECT * FROM rows WHERE penetrasyon_oran IS NOT NULL ORDER BY penetrasyon_oran, area_id, il LIMIT 1),
highest AS (SELECT * FROM rows WHERE penetrasyon_oran IS NOT NULL ORDER BY penetrasyon_oran DESC, area_id, il LIMIT 1)
SELECT (SELECT area_id FROM lowest) AS lowest_area,
       (SELECT il FROM lowest) AS lowest_il,
       (SELECT penetrasyon_oran FROM lowest) AS lowest_ratio,
       (SELECT area_id FROM highest) AS highest_area,
       (SELECT il FROM highest) AS highest_il,
       (SELECT penetrasyon_oran FROM highest) AS highest_ratio,
       (SELECT avg(penetrasyon_oran) FROM rows) AS mean_ratio,
       (SELECT coalesce(sum(polife_sayisi), 0)::BIGINT FROM rows) AS total_policies,
       (SELECT coalesce(sum(polife_sayisi), 0)::BIGINT FROM (SELECT DISTINCT * FROM rows)) AS distinct_policies
