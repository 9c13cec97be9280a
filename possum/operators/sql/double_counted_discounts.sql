-- Valid kind-3 or kind-4 discounts that also name a valid line of their bill and store.
WITH d AS (SELECT DISTINCT ON (id) id, bill_id, cuahang_id, code1, code2, total
           FROM hoadon_giamgia
           WHERE trangthai = 4 AND code1 IN (3, 4) AND code2 IS NOT NULL)
SELECT d.id, d.bill_id, d.cuahang_id, d.code1, d.total, count(*) AS line_copies
FROM d JOIN hoadon_chitiethanghoa l
  ON l.id = d.code2 AND l.bill_id = d.bill_id AND l.cuahang_id = d.cuahang_id
WHERE l.trangthai = 4
GROUP BY d.id, d.bill_id, d.cuahang_id, d.code1, d.total
