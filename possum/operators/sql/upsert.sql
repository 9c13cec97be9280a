-- The raw copy after merging every bill by id: unmatched raw rows unchanged,
-- matched raw rows with the bill's values and their own stamp, new bills inserted.
SELECT t.*
FROM raw_transactions t
WHERE t.id IS NULL OR NOT EXISTS (SELECT 1 FROM hoadon s WHERE s.id = t.id)
UNION ALL
SELECT t.id, s.cuahang_id, s.ca_id, s.room_id, s.start, s.finish, s.guests, s.sum,
       s.total, s.vat, s.phuphi, s.trangthai, s.khachhang_id, s.ghichu, s.created_date,
       t.loaded_at_ts
FROM raw_transactions t
JOIN hoadon s ON t.id = s.id
UNION ALL
SELECT s.*, TIMESTAMPTZ '2025-12-01 02:00:00+00' AS loaded_at_ts
FROM hoadon s
WHERE s.id IS NULL OR NOT EXISTS (SELECT 1 FROM raw_transactions t WHERE t.id = s.id)
