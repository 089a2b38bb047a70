-- The Gutenberg-Richter law of each province with at least twenty earthquakes.
SELECT il_adi, count(*) AS n,
       log10(exp(1)) / (avg(buyukluk) - 3.95) AS b_value,
       b_value / sqrt(n) AS b_error,
       log10(n / 35) + 4 * b_value AS a_value,
       pow(10, a_value - 6 * b_value) AS rate_m6,
       1 / rate_m6 AS return_years,
       1 - exp(-50 * rate_m6) AS chance_50_years
FROM {{source_priority_catalog}}
JOIN {{quake_province_assignment}} USING (record_id)
WHERE buyukluk BETWEEN 4 AND 9.5
GROUP BY il_adi
HAVING count(*) >= 20
