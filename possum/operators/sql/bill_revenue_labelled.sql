-- The report with the original Vietnamese column labels.
SELECT bill_id, store_code AS code, branch AS "Chi nhánh", room AS "Phòng",
       business_date AS "Ngày", guests AS "Số khách", total, vat, surcharge AS phuphi,
       net_revenue AS "Doanh Thu", gross_sales AS "Doanh Số", start, finish
FROM {{bill_revenue}} r
