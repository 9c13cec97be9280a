-- Row, id and copy counts of each source table and the raw bill copy.
SELECT 'cuahang' AS table_name, count(*) AS rows, count(DISTINCT id) AS distinct_ids,
       (SELECT count(*) FROM (SELECT id FROM cuahang WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS repeated_ids,
       count(*) - count(DISTINCT id) - count(*) FILTER (WHERE id IS NULL) AS extra_rows,
       count(*) FILTER (WHERE id IS NULL) AS null_ids,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cuahang)) AS exact_copies
FROM cuahang
UNION ALL
SELECT 'ca' AS table_name, count(*) AS rows, count(DISTINCT id) AS distinct_ids,
       (SELECT count(*) FROM (SELECT id FROM ca WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS repeated_ids,
       count(*) - count(DISTINCT id) - count(*) FILTER (WHERE id IS NULL) AS extra_rows,
       count(*) FILTER (WHERE id IS NULL) AS null_ids,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ca)) AS exact_copies
FROM ca
UNION ALL
SELECT 'hoadon' AS table_name, count(*) AS rows, count(DISTINCT id) AS distinct_ids,
       (SELECT count(*) FROM (SELECT id FROM hoadon WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS repeated_ids,
       count(*) - count(DISTINCT id) - count(*) FILTER (WHERE id IS NULL) AS extra_rows,
       count(*) FILTER (WHERE id IS NULL) AS null_ids,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM hoadon)) AS exact_copies
FROM hoadon
UNION ALL
SELECT 'hoadon_chitiethanghoa' AS table_name, count(*) AS rows, count(DISTINCT id) AS distinct_ids,
       (SELECT count(*) FROM (SELECT id FROM hoadon_chitiethanghoa WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS repeated_ids,
       count(*) - count(DISTINCT id) - count(*) FILTER (WHERE id IS NULL) AS extra_rows,
       count(*) FILTER (WHERE id IS NULL) AS null_ids,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM hoadon_chitiethanghoa)) AS exact_copies
FROM hoadon_chitiethanghoa
UNION ALL
SELECT 'hoadon_giamgia' AS table_name, count(*) AS rows, count(DISTINCT id) AS distinct_ids,
       (SELECT count(*) FROM (SELECT id FROM hoadon_giamgia WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS repeated_ids,
       count(*) - count(DISTINCT id) - count(*) FILTER (WHERE id IS NULL) AS extra_rows,
       count(*) FILTER (WHERE id IS NULL) AS null_ids,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM hoadon_giamgia)) AS exact_copies
FROM hoadon_giamgia
UNION ALL
SELECT 'khachhang' AS table_name, count(*) AS rows, count(DISTINCT id) AS distinct_ids,
       (SELECT count(*) FROM (SELECT id FROM khachhang WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS repeated_ids,
       count(*) - count(DISTINCT id) - count(*) FILTER (WHERE id IS NULL) AS extra_rows,
       count(*) FILTER (WHERE id IS NULL) AS null_ids,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM khachhang)) AS exact_copies
FROM khachhang
UNION ALL
SELECT 'raw_transactions' AS table_name, count(*) AS rows, count(DISTINCT id) AS distinct_ids,
       (SELECT count(*) FROM (SELECT id FROM raw_transactions WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS repeated_ids,
       count(*) - count(DISTINCT id) - count(*) FILTER (WHERE id IS NULL) AS extra_rows,
       count(*) FILTER (WHERE id IS NULL) AS null_ids,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_transactions)) AS exact_copies
FROM raw_transactions
