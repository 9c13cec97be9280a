-- Valid bills per store and hour of their start, however late they arrive.
SELECT cuahang_id, date_trunc('hour', start) AS window_start,
       date_trunc('hour', start) + INTERVAL 1 HOUR AS window_end,
       count(*) AS bills, CAST(sum(guests) AS BIGINT) AS guests,
       CAST(sum(coalesce(sum, 0) + coalesce(vat, 0) + coalesce(phuphi, 0)) AS DECIMAL(38,4))
           AS gross_sales
FROM hoadon
WHERE trangthai = 4
GROUP BY cuahang_id, date_trunc('hour', start)
