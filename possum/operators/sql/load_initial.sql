-- A first load copies every bill line and adds the run instant.
SELECT l.*, TIMESTAMPTZ '2025-12-01 02:00:00+00' AS loaded_at_ts
FROM hoadon_chitiethanghoa l
