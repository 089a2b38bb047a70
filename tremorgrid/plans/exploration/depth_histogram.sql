-- Counts in forty equal depth bins.
WITH depths AS (
    SELECT derinlik_km AS d, if(min(d) OVER () = max(d) OVER (), 0.5, 0) AS padding,
           min(d) OVER () - padding AS lo, max(d) OVER () + padding AS hi
    FROM {{finite_quakes}}
    WHERE derinlik_km IS NOT NULL
),
bins AS (SELECT lo, hi, unnest(range(40))::INT AS bin_no FROM (SELECT DISTINCT lo, hi FROM depths)),
counted AS (
    SELECT bin_no, b.lo + bin_no * (b.hi - b.lo) / 40 AS bin_low, b.lo + (bin_no + 1) * (b.hi - b.lo) / 40 AS bin_high,
           count(d) AS sayi, count(*) FILTER (d <= 70) AS shallow, count(*) FILTER (d > 70) AS deep
    FROM bins b
    LEFT JOIN depths p ON bin_no = least(floor((d - p.lo) * 40 / (p.hi - p.lo)), 39)
    GROUP BY bin_no, b.lo, b.hi
)
SELECT *, (sum(shallow) OVER ())::BIGINT AS shallow_total, (sum(deep) OVER ())::BIGINT AS deep_total
FROM counted
