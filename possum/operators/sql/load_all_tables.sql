-- One daily run over the six tables: the raw bill copy loads incrementally,
-- the five missing targets load in full.
WITH w AS (
    SELECT max(loaded_at_ts) AS stamp,
           date_trunc('millisecond', max(loaded_at_ts) AT TIME ZONE 'UTC') AS cutoff
    FROM raw_transactions),
s AS (SELECT h.* FROM hoadon h, w WHERE h.created_date > w.cutoff),
bills AS (
    SELECT count(*) AS extracted,
           count(*) FILTER (WHERE NOT EXISTS (
               SELECT 1 FROM raw_transactions t WHERE t.id = s.id)) AS inserted
    FROM s),
matched AS (SELECT count(*) AS updated FROM raw_transactions t JOIN s ON t.id = s.id),
run AS (SELECT TIMESTAMPTZ '2025-12-01 02:00:00+00' AS ts),
full_loads AS (
    SELECT 'raw_hoadon_chitiethanghoa' AS target, count(*) AS n FROM hoadon_chitiethanghoa
    UNION ALL SELECT 'raw_cuahang', count(*) FROM cuahang
    UNION ALL SELECT 'raw_ca', count(*) FROM ca
    UNION ALL SELECT 'raw_customer', count(*) FROM khachhang
    UNION ALL SELECT 'raw_sql_hoadon_giamgia', count(*) FROM hoadon_giamgia)
SELECT f.target, 'full' AS mode, f.n AS rows_extracted, f.n AS rows_inserted,
       CAST(0 AS BIGINT) AS rows_updated,
       CASE WHEN f.n > 0 THEN run.ts END AS watermark_after
FROM full_loads f, run
UNION ALL
SELECT 'raw_transactions', 'incremental', bills.extracted, bills.inserted, matched.updated,
       CASE WHEN bills.inserted > 0 THEN greatest(w.stamp, run.ts) ELSE w.stamp END
FROM bills, matched, w, run
