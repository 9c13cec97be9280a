-- All versions of the bills after one update of a history that began with the raw copy.
WITH o AS (SELECT DISTINCT * FROM raw_transactions),
same AS (SELECT * EXCLUDE loaded_at_ts FROM o INTERSECT SELECT * FROM hoadon)
SELECT o.* EXCLUDE loaded_at_ts, o.loaded_at_ts AS valid_from,
       CASE WHEN o.id IN (SELECT id FROM same) THEN NULL ELSE TIMESTAMPTZ '2025-12-01 02:00:00+00' END AS valid_to
FROM o
UNION ALL
SELECT h.*, TIMESTAMPTZ '2025-12-01 02:00:00+00', NULL
FROM hoadon h WHERE h.id NOT IN (SELECT id FROM same)
