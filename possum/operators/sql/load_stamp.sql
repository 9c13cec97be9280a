-- Every bill with one fixed load instant.
SELECT h.*, TIMESTAMPTZ '2025-12-01 02:00:00.654321+00' AS loaded_at_ts
FROM hoadon h
