-- For each cut-off year, how the scores up to it relate to the reports of magnitude 5 or more in the next ten years.
WITH scored AS (
    SELECT cutoff_year, il_adi,
           count(buyukluk) FILTER (year(tarih) <= cutoff_year) AS deprem_sayisi,
           max(buyukluk) FILTER (year(tarih) <= cutoff_year) AS max_buyukluk,
           count(*) FILTER (year(tarih) <= cutoff_year AND buyukluk >= 5) AS m5_ustu,
           count(*) FILTER (year(tarih) > cutoff_year AND buyukluk >= 5) AS later,
           coalesce(round_even((deprem_sayisi / nullif(max(deprem_sayisi) OVER peers, 0) * 5
                                + max_buyukluk / nullif(max(max_buyukluk) OVER peers, 0) * 3
                                + m5_ustu / nullif(max(m5_ustu) OVER peers, 0) * 2) * 100, 0) / 100, 0) AS score
    FROM {{quake_province_assignment}}
    JOIN {{studied_quakes}} USING (record_id)
    JOIN (SELECT range::INT AS cutoff_year FROM range(1999, 2015)) ON year(tarih) <= cutoff_year + 10
    GROUP BY cutoff_year, il_adi
    WINDOW peers AS (PARTITION BY cutoff_year)
)
SELECT cutoff_year, count(*) AS provinces, sum(later)::BIGINT AS later_reports,
       coalesce(sum(later) FILTER (place <= 10 AND score > 0), 0) / nullif(sum(later), 0) AS share_in_leaders,
       if(min(score) < max(score) AND min(later) < max(later), corr(score, later), NULL) AS correlation
FROM (SELECT *, row_number() OVER (PARTITION BY cutoff_year ORDER BY score DESC, il_adi) AS place FROM scored)
GROUP BY cutoff_year
