-- Source bills absent from the raw copy whose cursor is NULL or not after the watermark.
WITH w AS (SELECT date_trunc('millisecond', max(loaded_at_ts) AT TIME ZONE 'UTC') AS cutoff
           FROM raw_transactions)
SELECT h.id, h.cuahang_id, h.created_date, h.start,
       CASE WHEN h.created_date IS NULL THEN 'null_cursor'
            WHEN epoch_us(h.created_date) - epoch_us(h.start) > 86400000000 THEN 'entered_late'
            ELSE 'back_dated' END AS reason
FROM hoadon h, w
WHERE h.id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM raw_transactions r WHERE r.id = h.id)
  AND (h.created_date IS NULL OR h.created_date <= w.cutoff)
