-- Per eligible bill: rows, guests and four money columns summed then rounded.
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
SELECT store_code, branch, business_date, bill_id, room, start, finish,
       CAST(COUNT(bill_id) AS BIGINT) AS invoices,
       CAST(SUM(guests) AS BIGINT) AS guests,
       CAST(ROUND(SUM(sum), 0) AS DECIMAL(38,4)) AS subtotal,
       CAST(ROUND(SUM(total), 0) AS DECIMAL(38,4)) AS total,
       CAST(ROUND(SUM(vat), 0) AS DECIMAL(38,4)) AS vat,
       CAST(ROUND(SUM(phuphi), 0) AS DECIMAL(38,4)) AS surcharge
FROM e
GROUP BY store_code, branch, business_date, bill_id, room, start, finish
