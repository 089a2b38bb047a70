-- Exact statistics of the four numeric columns.
SELECT column_name, count(v) AS n, avg(v) AS mean_value, stddev_samp(v) AS std_value, min(v) AS min_value,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max_value
FROM (SELECT unnest(['buyukluk', 'derinlik_km', 'enlem', 'boylam']) AS column_name)
LEFT JOIN (UNPIVOT {{finite_quakes}} ON buyukluk, derinlik_km, enlem, boylam INTO NAME column_name VALUE v)
    USING (column_name)
GROUP BY column_name
