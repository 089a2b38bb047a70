-- The provinces' scores and ranks without and with the reports received from 2023 on.
WITH moments AS (
    SELECT *, unnest(if(year(received_at) < 2023, ['before', 'after'], ['after'])) AS moment
    FROM {{quake_province_assignment}}
    JOIN {{finite_quakes}} USING (record_id)
),
scored AS (
    SELECT moment, il_adi,
           count(buyukluk) AS deprem_sayisi, avg(buyukluk) AS ort_buyukluk, max(buyukluk) AS max_buyukluk,
           count(*) FILTER (buyukluk >= 5) AS m5_ustu,
           round_even((deprem_sayisi / nullif(max(deprem_sayisi) OVER peers, 0) * 5
                       + max_buyukluk / nullif(max(max_buyukluk) OVER peers, 0) * 3
                       + m5_ustu / nullif(max(m5_ustu) OVER peers, 0) * 2) * 100, 0) / 100 AS score
    FROM moments
    GROUP BY moment, il_adi
    WINDOW peers AS (PARTITION BY moment)
),
ranked AS (
    SELECT *, if(score IS NULL, NULL, rank() OVER (PARTITION BY moment ORDER BY score DESC NULLS LAST))::INT AS place
    FROM scored
)
SELECT a.il_adi, coalesce(b.deprem_sayisi, 0) AS count_before, b.score AS score_before, b.place AS rank_before,
       a.deprem_sayisi AS count_after, a.score AS score_after, a.place AS rank_after, a.ort_buyukluk
FROM ranked a
LEFT JOIN ranked b ON b.il_adi = a.il_adi AND b.moment = 'before'
WHERE a.moment = 'after'
