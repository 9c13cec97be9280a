-- The gap between the report on the sources and the one on their raw copies, by store, month and cause.
WITH s AS (SELECT store_code, CAST(date_trunc('month', business_date) AS DATE) AS month, bill_id, sum(net_revenue) AS s
           FROM {{bill_revenue}} x GROUP BY ALL),
r AS (
    WITH cuahang AS (SELECT * EXCLUDE loaded_at_ts FROM main.loaded_cuahang),
    ca AS (SELECT * EXCLUDE loaded_at_ts FROM main.loaded_ca),
    hoadon AS (SELECT * EXCLUDE loaded_at_ts FROM main.raw_transactions),
    hoadon_chitiethanghoa AS (SELECT * EXCLUDE loaded_at_ts FROM main.loaded_hoadon_chitiethanghoa),
    hoadon_giamgia AS (SELECT * EXCLUDE loaded_at_ts FROM main.loaded_hoadon_giamgia)
    SELECT store_code, CAST(date_trunc('month', business_date) AS DATE) AS month, bill_id, sum(net_revenue) AS r
    FROM {{bill_revenue}} x GROUP BY ALL),
b AS (SELECT *, bill_id IN (SELECT id FROM raw_transactions) AS loaded FROM s FULL JOIN r USING (store_code, month, bill_id))
SELECT store_code, month,
       CAST(coalesce(sum(s), 0) AS DECIMAL(38,4)) AS source_revenue,
       CAST(coalesce(sum(r), 0) AS DECIMAL(38,4)) AS raw_revenue,
       CAST(coalesce(sum(s) FILTER (r IS NULL AND NOT loaded), 0) AS DECIMAL(38,4)) AS not_loaded,
       CAST(coalesce(sum(s) FILTER (r IS NULL AND loaded), 0) AS DECIMAL(38,4)) AS left_out,
       CAST(coalesce(sum(r) FILTER (s IS NULL), 0) AS DECIMAL(38,4)) AS only_raw,
       CAST(coalesce(sum(s - r) FILTER (s IS NOT NULL AND r IS NOT NULL), 0) AS DECIMAL(38,4)) AS changed
FROM b GROUP BY store_code, month
