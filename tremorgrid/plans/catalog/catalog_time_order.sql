-- Every report's place in time order and the wait since the one before.
SELECT record_id, tarih,
       row_number() OVER in_time - 1 AS row_no,
       lag(record_id) OVER in_time AS previous_id,
       (epoch_us(tarih) - epoch_us(lag(tarih) OVER in_time)) // 1000000 AS gap_seconds
FROM {{finite_quakes}}
WINDOW in_time AS (ORDER BY tarih NULLS LAST, record_id)
