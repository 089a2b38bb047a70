-- The provinces' scores and ranks over each ten years in a row.
WITH scored AS (
    SELECT end_year, il_adi, count(buyukluk) AS deprem_sayisi, max(buyukluk) AS max_buyukluk,
           count(*) FILTER (buyukluk >= 5) AS m5_ustu,
           round_even((deprem_sayisi / nullif(max(deprem_sayisi) OVER peers, 0) * 5
                       + max_buyukluk / nullif(max(max_buyukluk) OVER peers, 0) * 3
                       + m5_ustu / nullif(max(m5_ustu) OVER peers, 0) * 2) * 100, 0) / 100 AS sismik_skor
    FROM {{quake_province_assignment}}
    JOIN {{finite_quakes}} USING (record_id)
    JOIN (SELECT range::INT AS end_year FROM range(1999, 2025)) ON year(tarih) BETWEEN end_year - 9 AND end_year
    GROUP BY end_year, il_adi
    WINDOW peers AS (PARTITION BY end_year)
),
ranked AS (
    SELECT *, if(sismik_skor IS NULL, NULL, rank() OVER by_score)::INT AS rank_no
    FROM scored
    WINDOW by_score AS (PARTITION BY end_year ORDER BY sismik_skor DESC NULLS LAST)
)
SELECT later.*, earlier.rank_no - later.rank_no AS rank_change
FROM ranked later
LEFT JOIN ranked earlier ON earlier.il_adi = later.il_adi AND earlier.end_year = later.end_year - 1
