-- Every rule that a report breaks.
WITH q AS {{finite_quakes}},
broken (record_id, rule_name, severity) AS (
    SELECT record_id, 'no_time', 'reject' FROM q WHERE tarih IS NULL
    UNION ALL SELECT record_id, 'no_magnitude', 'reject' FROM q WHERE buyukluk IS NULL
    UNION ALL SELECT record_id, 'no_location', 'reject' FROM q WHERE enlem IS NULL OR boylam IS NULL
    UNION ALL SELECT record_id, 'outside_years', 'reject' FROM q WHERE year(tarih) NOT BETWEEN 1990 AND 2024
    UNION ALL SELECT record_id, 'outside_box', 'reject' FROM q
        WHERE enlem IS NOT NULL AND boylam IS NOT NULL AND NOT (enlem BETWEEN 35 AND 43 AND boylam BETWEEN 25 AND 45)
    UNION ALL SELECT record_id, 'too_small', 'reject' FROM q WHERE buyukluk < 4
    UNION ALL SELECT record_id, 'too_deep', 'warn' FROM q WHERE derinlik_km > 700
    UNION ALL SELECT record_id, 'too_large', 'warn' FROM q WHERE buyukluk > 9.5
)
SELECT *, bool_and(severity = 'warn') OVER (PARTITION BY record_id) AS accepted
FROM broken
