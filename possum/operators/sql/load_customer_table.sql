-- A first load of the customers: every row, names already clean, plus the run instant.
SELECT k.*, TIMESTAMPTZ '2025-12-01 02:00:00+00' AS loaded_at_ts
FROM khachhang k
