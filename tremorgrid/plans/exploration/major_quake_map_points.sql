-- The major reports in the region, with marker size and colour.
SELECT record_id, boylam, enlem, buyukluk, pow(buyukluk, 3) AS marker_size,
       coalesce((buyukluk - min(buyukluk) OVER ()) / nullif(max(buyukluk) OVER () - min(buyukluk) OVER (), 0), 0)
           AS colour
FROM {{catalog_exploration}}
WHERE enlem BETWEEN 35 AND 43 AND boylam BETWEEN 25 AND 45
