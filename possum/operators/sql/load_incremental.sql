-- The raw copy after one incremental run: the extract is the bills created
-- after the millisecond-cut watermark, merged by id as in the upsert.
WITH w AS (
    SELECT date_trunc('millisecond', max(loaded_at_ts) AT TIME ZONE 'UTC') AS cutoff
    FROM raw_transactions),
s AS (SELECT h.* FROM hoadon h, w WHERE h.created_date > w.cutoff)
SELECT t.*
FROM raw_transactions t
WHERE t.id IS NULL OR NOT EXISTS (SELECT 1 FROM s WHERE s.id = t.id)
UNION ALL
SELECT t.id, s.cuahang_id, s.ca_id, s.room_id, s.start, s.finish, s.guests, s.sum,
       s.total, s.vat, s.phuphi, s.trangthai, s.khachhang_id, s.ghichu, s.created_date,
       t.loaded_at_ts
FROM raw_transactions t
JOIN s ON t.id = s.id
UNION ALL
SELECT s.*, TIMESTAMPTZ '2025-12-01 02:00:00+00' AS loaded_at_ts
FROM s
WHERE s.id IS NULL OR NOT EXISTS (SELECT 1 FROM raw_transactions t WHERE t.id = s.id)
