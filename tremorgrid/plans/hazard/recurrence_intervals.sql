-- Per province, the gaps between the days with a report of magnitude 5 or more.
WITH days AS (
    SELECT DISTINCT il_adi, tarih::DATE AS day
    FROM {{studied_quakes}}
    JOIN {{quake_province_assignment}} USING (record_id)
    WHERE buyukluk >= 5
)
SELECT il_adi, count(*) AS active_days,
       avg(gap) AS mean_gap, median(gap::DOUBLE) AS median_gap, max(gap)::INT AS max_gap,
       max(day) AS last_day, (DATE '2024-12-31' - max(day))::INT AS quiet_days
FROM (SELECT *, day - lag(day) OVER (PARTITION BY il_adi ORDER BY day) AS gap FROM days)
GROUP BY il_adi
