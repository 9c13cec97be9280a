-- Report rows per shift of their bill, with the shift's cashier.
WITH r AS {{bill_revenue}},
shift AS (SELECT DISTINCT id, thu_ngan FROM ca)
SELECT b.ca_id AS shift_id, max(r.store_code) AS store_code,
       max(r.business_date) AS business_date, max(s.thu_ngan) AS cashier,
       count(*) AS bills, CAST(sum(r.guests) AS BIGINT) AS guests,
       CAST(sum(r.gross_sales) AS DECIMAL(38,4)) AS gross_sales,
       CAST(sum(r.net_revenue) AS DECIMAL(38,4)) AS net_revenue
FROM r
JOIN hoadon b ON b.id = r.bill_id
LEFT JOIN shift s ON s.id = b.ca_id
GROUP BY b.ca_id
