-- Every province with its score, and labels for the top five.
SELECT il, il_adi, coalesce(s.sismik_skor, 0) AS sismik_skor, coalesce(place <= 5, false) AS top_five,
       if(top_five, il_adi || chr(10) || printf('%.1f', coalesce(s.sismik_skor, 0)), NULL) AS label,
       if(top_five, centroid_x, NULL) AS label_x,
       if(top_five, centroid_y, NULL) AS label_y
FROM {{province_centroids}}
LEFT JOIN (
    SELECT *, row_number() OVER (ORDER BY sismik_skor DESC NULLS LAST, il_adi) AS place FROM {{province_seismic_score}}
) s USING (il_adi)
