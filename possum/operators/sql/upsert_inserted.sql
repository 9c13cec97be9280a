-- Bills whose id is not in the raw copy, stamped with the run instant.
SELECT s.*, TIMESTAMPTZ '2025-12-01 02:00:00+00' AS loaded_at_ts
FROM hoadon s
WHERE s.id IS NULL OR NOT EXISTS (SELECT 1 FROM raw_transactions t WHERE t.id = s.id)
