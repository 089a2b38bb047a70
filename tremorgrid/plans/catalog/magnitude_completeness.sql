-- Per source and decade, the lowest magnitude from 4.0 above which the events' current magnitudes fit a geometric law.
WITH events AS (
    SELECT kaynak, (year(tarih) // 10 * 10)::INT AS decade, round_even(buyukluk * 10, 0) AS tenths
    FROM {{current_quakes}}
    WHERE year(tarih) BETWEEN 1990 AND 2024 AND enlem BETWEEN 35 AND 43 AND boylam BETWEEN 25 AND 45
      AND buyukluk BETWEEN 4 AND 9.5
), errors AS (
    SELECT kaynak, decade, cut, count(*) AS n, sum(tenths - cut) / sum(tenths - cut + 1) AS ratio,
           abs(count(*) FILTER (tenths <= up_to) / n - 1 + pow(ratio, up_to - cut + 1)) AS error
    FROM events JOIN range(40, 96) cuts(cut) ON tenths >= cut JOIN range(40, 96) steps(up_to) ON up_to >= cut
    GROUP BY kaynak, decade, cut, up_to
), fits AS (
    SELECT kaynak, decade, cut, n, ratio, max(error) AS error FROM errors GROUP BY ALL
)
SELECT kaynak, decade, max(n) AS events, -10 * log10(nullif(arg_min(ratio, cut), 0)) AS b_value,
       arg_min(error, cut) AS misfit,
       min(cut) FILTER (n >= 50 AND error <= greatest(1.36 / sqrt(n), 0.02)) / 10 AS complete_from,
       CASE WHEN max(n) >= 50 THEN complete_from IS NOT DISTINCT FROM 4 END AS covers_study
FROM fits
GROUP BY kaynak, decade
