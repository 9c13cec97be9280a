-- Valid bills per known customer id, with the customer's home store.
SELECT b.khachhang_id, min(b.start) AS first_visit, max(b.start) AS last_visit,
       count(*) AS visits,
       CAST(sum(coalesce(b.sum, 0) + coalesce(b.vat, 0) + coalesce(b.phuphi, 0))
            AS DECIMAL(38,4)) AS gross,
       any_value(k.cuahang_id) AS home_store
FROM hoadon b LEFT JOIN khachhang k ON k.id = b.khachhang_id
WHERE b.trangthai = 4 AND b.khachhang_id IS NOT NULL
GROUP BY b.khachhang_id
