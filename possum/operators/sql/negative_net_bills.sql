-- Report rows with negative net revenue.
SELECT bill_id, store_code, branch, business_date, gross_sales, net_revenue,
       CAST(gross_sales - net_revenue AS DECIMAL(38,4)) AS discounts
FROM {{bill_revenue}} r
WHERE net_revenue < 0
