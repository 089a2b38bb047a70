-- Per decade, the least-squares line from national to worldwide magnitudes.
WITH readings AS (
    SELECT (year(tarih) // 10 * 10)::INT AS decade, afad_buyukluk AS x, usgs_buyukluk AS y
    FROM {{cross_source_matches}}
    JOIN {{finite_quakes}} ON record_id = afad_id
    WHERE afad_buyukluk <= 9.5 AND usgs_buyukluk <= 9.5
),
lines AS (
    SELECT decade, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope
    FROM readings
    GROUP BY decade
    HAVING count(*) >= 3 AND count(DISTINCT x) > 1
)
SELECT decade, count(*) AS pairs, intercept, slope, sqrt(avg(pow(y - intercept - slope * x, 2))) AS rmse,
       intercept + slope * 6 AS converted_m6
FROM readings
LEFT JOIN lines USING (decade)
GROUP BY decade, intercept, slope
