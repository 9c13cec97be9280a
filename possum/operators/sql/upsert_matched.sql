-- Raw rows whose id is a bill id: the bill's values, the raw row's id and stamp.
SELECT t.id, s.cuahang_id, s.ca_id, s.room_id, s.start, s.finish, s.guests, s.sum,
       s.total, s.vat, s.phuphi, s.trangthai, s.khachhang_id, s.ghichu, s.created_date,
       t.loaded_at_ts
FROM raw_transactions t
JOIN hoadon s ON t.id = s.id
