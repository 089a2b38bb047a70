-- Per benchmark line and province, the policies that the rows below the line lack to reach it.
WITH lines AS (
    SELECT 'published' AS benchmark, 0.38::DOUBLE AS line_ratio
    UNION ALL
    SELECT 'mean', avg(penetrasyon_oran) FROM insurance WHERE isfinite(penetrasyon_oran)
), judged AS (
    SELECT *, line_ratio - penetrasyon_oran > 1e-9 AS short
    FROM (SELECT DISTINCT * FROM insurance) JOIN {{province_keys}} USING (il), lines
    WHERE polife_sayisi > 0 AND penetrasyon_oran > 0 AND isfinite(penetrasyon_oran)
)
SELECT benchmark, province_key, line_ratio, count(DISTINCT area_id) AS areas,
       count(DISTINCT area_id) FILTER (short) AS areas_below,
       coalesce(sum(polife_sayisi * (line_ratio / penetrasyon_oran - 1)) FILTER (short), 0) AS missing_policies,
       missing_policies / nullif(sum(missing_policies) OVER (PARTITION BY benchmark), 0) AS national_share
FROM judged
GROUP BY benchmark, province_key, line_ratio
