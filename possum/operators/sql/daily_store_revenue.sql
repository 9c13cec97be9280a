-- Report rows summed per store and business date.
SELECT store_code, business_date, max(branch) AS branch, count(*) AS bills,
       CAST(sum(guests) AS BIGINT) AS guests,
       CAST(sum(gross_sales) AS DECIMAL(38,4)) AS gross_sales,
       CAST(sum(net_revenue) AS DECIMAL(38,4)) AS net_revenue,
       CAST(sum(gross_sales) - sum(net_revenue) AS DECIMAL(38,4)) AS discounts
FROM {{bill_revenue}} r
GROUP BY store_code, business_date
