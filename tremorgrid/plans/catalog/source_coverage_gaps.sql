-- Each source's runs of three or more days without a report.
WITH reports AS (SELECT kaynak, tarih::DATE AS day FROM {{finite_quakes}} WHERE year(tarih) BETWEEN 1990 AND 2024),
silent AS (
    SELECT kaynak, unnest(generate_series(DATE '1990-01-01', DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT kaynak FROM reports)
    EXCEPT
    SELECT kaynak, day FROM reports
),
runs AS (SELECT *, day - (row_number() OVER (PARTITION BY kaynak ORDER BY day))::INT AS run FROM silent)
SELECT kaynak, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS silent_days,
       coalesce(sum(others), 0)::BIGINT AS backup_rows
FROM runs
LEFT JOIN (SELECT day, count(*) AS others FROM reports GROUP BY day) USING (day)
GROUP BY kaynak, run
HAVING count(*) >= 3
