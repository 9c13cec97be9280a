-- Declared raw tables: only the raw bill copy is present.
SELECT 'raw_transactions' AS table_name, true AS present, count(*) AS row_count,
       max(loaded_at_ts) AS last_loaded_at
FROM raw_transactions
UNION ALL
SELECT name, false, CAST(NULL AS BIGINT), CAST(NULL AS TIMESTAMPTZ)
FROM (VALUES ('raw_cuahang'), ('raw_ca'), ('raw_customer'), ('raw_sql_hoadon_giamgia'),
             ('raw_hoadon_chitiethanghoa')) AS absent(name)
