-- Bill revenue report with default parameters: totals left-joined to three
-- independently aggregated discount amounts; ordered by branch.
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
),
totals AS (
SELECT store_code, branch, business_date, bill_id, room, start, finish,
       CAST(COUNT(bill_id) AS BIGINT) AS invoices,
       CAST(SUM(guests) AS BIGINT) AS guests,
       CAST(ROUND(SUM(sum), 0) AS DECIMAL(38,4)) AS subtotal,
       CAST(ROUND(SUM(total), 0) AS DECIMAL(38,4)) AS total,
       CAST(ROUND(SUM(vat), 0) AS DECIMAL(38,4)) AS vat,
       CAST(ROUND(SUM(phuphi), 0) AS DECIMAL(38,4)) AS surcharge
FROM e
GROUP BY store_code, branch, business_date, bill_id, room, start, finish
),
goods AS (
  SELECT e.store_code, e.business_date, e.bill_id, SUM(d.total) AS goods_discount
  FROM e
  JOIN hoadon_giamgia d ON d.bill_id = e.bill_id AND d.cuahang_id = e.store_code
  JOIN hoadon_chitiethanghoa l ON l.bill_id = e.bill_id AND l.cuahang_id = e.store_code AND d.code2 = l.id
  WHERE d.trangthai = 4 AND l.trangthai = 4
  GROUP BY e.store_code, e.business_date, e.bill_id
),
cust AS (
  SELECT e.store_code, e.business_date, e.bill_id, SUM(d.total) AS customer_discount
  FROM e
  JOIN hoadon_giamgia d ON d.bill_id = e.bill_id AND d.cuahang_id = e.store_code
  WHERE d.trangthai = 4 AND d.code1 = 3
  GROUP BY e.store_code, e.business_date, e.bill_id
),
inv AS (
  SELECT e.store_code, e.business_date, e.bill_id, SUM(d.total) AS invoice_discount
  FROM e
  JOIN hoadon_giamgia d ON d.bill_id = e.bill_id AND d.cuahang_id = e.store_code
  WHERE d.trangthai = 4 AND d.code1 = 4
  GROUP BY e.store_code, e.business_date, e.bill_id
)
SELECT t.bill_id, t.store_code, t.branch, t.room, t.business_date, t.guests,
       t.total, t.vat, t.surcharge,
       CAST(COALESCE(t.subtotal, 0) + COALESCE(t.vat, 0) + COALESCE(t.surcharge, 0)
            - COALESCE(g.goods_discount, 0) - COALESCE(c.customer_discount, 0)
            - COALESCE(i.invoice_discount, 0) AS DECIMAL(38,4)) AS net_revenue,
       CAST(COALESCE(t.subtotal, 0) + COALESCE(t.vat, 0) + COALESCE(t.surcharge, 0)
            AS DECIMAL(38,4)) AS gross_sales,
       t.start, t.finish
FROM totals t
LEFT JOIN goods g ON g.store_code = t.store_code AND g.business_date = t.business_date AND g.bill_id = t.bill_id
LEFT JOIN cust c ON c.store_code = t.store_code AND c.business_date = t.business_date AND c.bill_id = t.bill_id
LEFT JOIN inv i ON i.store_code = t.store_code AND i.business_date = t.business_date AND i.bill_id = t.bill_id
ORDER BY t.branch
