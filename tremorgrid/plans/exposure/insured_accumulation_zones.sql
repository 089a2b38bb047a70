-- The circle of 25 km with the most to claim, then the next that is over 50 km from it, and so on.
WITH RECURSIVE insured AS (
    SELECT boylam, enlem, amount
    FROM population
    JOIN (
        SELECT area_id, sum(polife_sayisi::HUGEINT * ort_tazminat_tl) AS amount
        FROM (SELECT DISTINCT * FROM insurance)
        GROUP BY area_id
    ) USING (area_id)
    WHERE amount > 0 AND isfinite(enlem + boylam) AND enlem BETWEEN 35 AND 43 AND boylam BETWEEN 25 AND 45
),
circles AS (
    SELECT x, y, count(*) AS areas, sum(amount) AS total, row_number() OVER (ORDER BY sum(amount) DESC, x, y) AS place
    FROM insured
    JOIN (SELECT range / 20 AS x FROM range(500, 901)) ON abs(x - boylam) < 0.5
    JOIN (SELECT range / 20 AS y FROM range(700, 861)) ON abs(y - enlem) < 0.5
    WHERE 2 * 6371 * asin(sqrt(pow(sin(radians(y - enlem) / 2), 2)
        + cos(radians(y)) * cos(radians(enlem)) * pow(sin(radians(x - boylam) / 2), 2))) <= 25
    GROUP BY x, y
),
still_open AS (
    SELECT 1 AS zone_no, * FROM circles
    UNION ALL
    SELECT o.* REPLACE (o.zone_no + 1 AS zone_no)
    FROM still_open o, (SELECT arg_min(x, place) AS x, arg_min(y, place) AS y FROM still_open) best
    WHERE 2 * 6371 * asin(sqrt(pow(sin(radians(o.y - best.y) / 2), 2)
        + cos(radians(o.y)) * cos(radians(best.y)) * pow(sin(radians(o.x - best.x) / 2), 2))) > 50
)
SELECT zone_no, x AS centre_boylam, y AS centre_enlem, areas, total::DOUBLE AS potential_claims,
       total::DOUBLE / (SELECT sum(amount) FROM insured) AS national_share
FROM (SELECT zone_no, min(place) AS place FROM still_open GROUP BY zone_no)
JOIN circles USING (place)
