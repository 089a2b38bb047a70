-- Counts in eight half-magnitude bins.
SELECT bin_no, bin_low, bin_low + 0.5 AS bin_high, count(buyukluk) AS sayi, format('{:,}', count(buyukluk)) AS label
FROM (SELECT range::INT AS bin_no, 4 + range / 2 AS bin_low FROM range(8))
LEFT JOIN {{finite_quakes}} ON buyukluk >= bin_low AND (buyukluk < bin_low + 0.5 OR bin_no = 7 AND buyukluk = 8)
GROUP BY bin_no, bin_low
