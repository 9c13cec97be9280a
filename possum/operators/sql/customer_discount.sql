-- Per eligible bill key: customer_discount.
WITH e AS (
SELECT b.id AS bill_id, c.code AS store_code, c.name AS branch,
       CAST(s.date AS DATE) AS business_date, b.room_id AS room, b.start, b.finish,
       b.guests, b.sum, b.total, b.vat, b.phuphi
FROM cuahang c
JOIN ca s ON c.code = s.cuahang_id
JOIN hoadon b ON s.id = b.ca_id AND s.cuahang_id = b.cuahang_id
WHERE s.cuahang_id IN ('1','4','5','6','7','9','10','11','12','13','14','16','17','18','19',
                       '22','23','24','25','29','31','32','33','35')
  AND CAST(s.date AS DATE) BETWEEN DATE '2018-01-01' AND DATE '2025-10-20'
  AND c.trangthai = 4 AND s.trangthai = 4 AND b.trangthai = 4
)
SELECT e.store_code, e.business_date, e.bill_id, CAST(SUM(d.total) AS DECIMAL(38,4)) AS customer_discount
FROM e
JOIN hoadon_giamgia d ON d.bill_id = e.bill_id AND d.cuahang_id = e.store_code
WHERE d.trangthai = 4 AND d.code1 = 3
GROUP BY e.store_code, e.business_date, e.bill_id
