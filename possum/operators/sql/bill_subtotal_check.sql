-- Bills whose subtotal differs from the sum of their valid lines of the same store.
WITH l AS (SELECT DISTINCT ON (id) id, bill_id, cuahang_id, thanhtien
           FROM hoadon_chitiethanghoa WHERE trangthai = 4),
t AS (SELECT bill_id, cuahang_id, sum(thanhtien) AS total FROM l GROUP BY ALL)
SELECT b.id, b.cuahang_id, b.sum AS recorded,
       CAST(coalesce(t.total, 0) AS DECIMAL(38,4)) AS lines_total,
       CAST(b.sum - coalesce(t.total, 0) AS DECIMAL(38,4)) AS difference
FROM hoadon b LEFT JOIN t ON t.bill_id = b.id AND t.cuahang_id = b.cuahang_id
WHERE b.sum IS NULL OR b.sum <> coalesce(t.total, 0)
