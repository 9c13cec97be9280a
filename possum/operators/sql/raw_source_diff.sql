-- Per bill id in either table: missing from raw, gone from source, stale or the same.
WITH s AS (SELECT * FROM hoadon WHERE id IS NOT NULL),
r AS (SELECT * FROM raw_transactions WHERE id IS NOT NULL),
pairs AS (
    SELECT s.id, list_filter([
        CASE WHEN s.cuahang_id IS DISTINCT FROM r.cuahang_id THEN 'cuahang_id' END,
        CASE WHEN s.ca_id IS DISTINCT FROM r.ca_id THEN 'ca_id' END,
        CASE WHEN s.room_id IS DISTINCT FROM r.room_id THEN 'room_id' END,
        CASE WHEN s.start IS DISTINCT FROM r.start THEN 'start' END,
        CASE WHEN s.finish IS DISTINCT FROM r.finish THEN 'finish' END,
        CASE WHEN s.guests IS DISTINCT FROM r.guests THEN 'guests' END,
        CASE WHEN s.sum IS DISTINCT FROM r.sum THEN 'sum' END,
        CASE WHEN s.total IS DISTINCT FROM r.total THEN 'total' END,
        CASE WHEN s.vat IS DISTINCT FROM r.vat THEN 'vat' END,
        CASE WHEN s.phuphi IS DISTINCT FROM r.phuphi THEN 'phuphi' END,
        CASE WHEN s.trangthai IS DISTINCT FROM r.trangthai THEN 'trangthai' END,
        CASE WHEN s.khachhang_id IS DISTINCT FROM r.khachhang_id THEN 'khachhang_id' END,
        CASE WHEN s.ghichu IS DISTINCT FROM r.ghichu THEN 'ghichu' END,
        CASE WHEN s.created_date IS DISTINCT FROM r.created_date THEN 'created_date' END
        ], lambda x: x IS NOT NULL) AS diff
    FROM s JOIN r ON s.id = r.id),
both_sides AS (
    SELECT id, count(*) AS raw_rows, list_sort(list_distinct(flatten(list(diff)))) AS differing
    FROM pairs GROUP BY id)
SELECT id, CASE WHEN len(differing) > 0 THEN 'stale' ELSE 'same' END AS status,
       raw_rows, differing
FROM both_sides
UNION ALL
SELECT id, 'missing_in_raw', 0, CAST([] AS VARCHAR[])
FROM s WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.id = s.id)
UNION ALL
SELECT id, 'gone_from_source', count(*), CAST([] AS VARCHAR[])
FROM r WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.id = r.id)
GROUP BY id
