-- What a repair changes in each raw table, by id; afterwards it holds its source's rows.
SELECT 'raw_cuahang' AS target,
       (SELECT count(*) FROM (SELECT id FROM cuahang EXCEPT SELECT id FROM loaded_cuahang)) AS ids_added,
       (SELECT count(*) FROM (
            SELECT id FROM ((SELECT * FROM cuahang EXCEPT SELECT * EXCLUDE loaded_at_ts FROM loaded_cuahang)
                            UNION ALL (SELECT * EXCLUDE loaded_at_ts FROM loaded_cuahang EXCEPT SELECT * FROM cuahang))
            INTERSECT SELECT id FROM cuahang INTERSECT SELECT id FROM loaded_cuahang)) AS ids_updated,
       (SELECT count(*) FROM (SELECT id FROM loaded_cuahang EXCEPT SELECT id FROM cuahang)) AS ids_removed,
       (SELECT count(*) FROM cuahang) AS rows_after
UNION ALL
SELECT 'raw_ca' AS target,
       (SELECT count(*) FROM (SELECT id FROM ca EXCEPT SELECT id FROM loaded_ca)) AS ids_added,
       (SELECT count(*) FROM (
            SELECT id FROM ((SELECT * FROM ca EXCEPT SELECT * EXCLUDE loaded_at_ts FROM loaded_ca)
                            UNION ALL (SELECT * EXCLUDE loaded_at_ts FROM loaded_ca EXCEPT SELECT * FROM ca))
            INTERSECT SELECT id FROM ca INTERSECT SELECT id FROM loaded_ca)) AS ids_updated,
       (SELECT count(*) FROM (SELECT id FROM loaded_ca EXCEPT SELECT id FROM ca)) AS ids_removed,
       (SELECT count(*) FROM ca) AS rows_after
UNION ALL
SELECT 'raw_transactions' AS target,
       (SELECT count(*) FROM (SELECT id FROM hoadon EXCEPT SELECT id FROM raw_transactions)) AS ids_added,
       (SELECT count(*) FROM (
            SELECT id FROM ((SELECT * FROM hoadon EXCEPT SELECT * EXCLUDE loaded_at_ts FROM raw_transactions)
                            UNION ALL (SELECT * EXCLUDE loaded_at_ts FROM raw_transactions EXCEPT SELECT * FROM hoadon))
            INTERSECT SELECT id FROM hoadon INTERSECT SELECT id FROM raw_transactions)) AS ids_updated,
       (SELECT count(*) FROM (SELECT id FROM raw_transactions EXCEPT SELECT id FROM hoadon)) AS ids_removed,
       (SELECT count(*) FROM hoadon) AS rows_after
UNION ALL
SELECT 'raw_hoadon_chitiethanghoa' AS target,
       (SELECT count(*) FROM (SELECT id FROM hoadon_chitiethanghoa EXCEPT SELECT id FROM loaded_hoadon_chitiethanghoa)) AS ids_added,
       (SELECT count(*) FROM (
            SELECT id FROM ((SELECT * FROM hoadon_chitiethanghoa EXCEPT SELECT * EXCLUDE loaded_at_ts FROM loaded_hoadon_chitiethanghoa)
                            UNION ALL (SELECT * EXCLUDE loaded_at_ts FROM loaded_hoadon_chitiethanghoa EXCEPT SELECT * FROM hoadon_chitiethanghoa))
            INTERSECT SELECT id FROM hoadon_chitiethanghoa INTERSECT SELECT id FROM loaded_hoadon_chitiethanghoa)) AS ids_updated,
       (SELECT count(*) FROM (SELECT id FROM loaded_hoadon_chitiethanghoa EXCEPT SELECT id FROM hoadon_chitiethanghoa)) AS ids_removed,
       (SELECT count(*) FROM hoadon_chitiethanghoa) AS rows_after
UNION ALL
SELECT 'raw_sql_hoadon_giamgia' AS target,
       (SELECT count(*) FROM (SELECT id FROM hoadon_giamgia EXCEPT SELECT id FROM loaded_hoadon_giamgia)) AS ids_added,
       (SELECT count(*) FROM (
            SELECT id FROM ((SELECT * FROM hoadon_giamgia EXCEPT SELECT * EXCLUDE loaded_at_ts FROM loaded_hoadon_giamgia)
                            UNION ALL (SELECT * EXCLUDE loaded_at_ts FROM loaded_hoadon_giamgia EXCEPT SELECT * FROM hoadon_giamgia))
            INTERSECT SELECT id FROM hoadon_giamgia INTERSECT SELECT id FROM loaded_hoadon_giamgia)) AS ids_updated,
       (SELECT count(*) FROM (SELECT id FROM loaded_hoadon_giamgia EXCEPT SELECT id FROM hoadon_giamgia)) AS ids_removed,
       (SELECT count(*) FROM hoadon_giamgia) AS rows_after
