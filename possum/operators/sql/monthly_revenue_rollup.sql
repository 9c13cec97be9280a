-- Report rows by store and month, with store, month and grand subtotals.
WITH r AS (SELECT store_code, date_trunc('month', business_date)::DATE AS month,
                  gross_sales, net_revenue FROM {{bill_revenue}} x)
SELECT 'store_month' AS level, store_code, month, count(*) AS bills,
       CAST(sum(gross_sales) AS DECIMAL(38,4)) AS gross_sales,
       CAST(sum(net_revenue) AS DECIMAL(38,4)) AS net_revenue
FROM r GROUP BY store_code, month
UNION ALL
SELECT 'store', store_code, NULL, count(*), CAST(sum(gross_sales) AS DECIMAL(38,4)),
       CAST(sum(net_revenue) AS DECIMAL(38,4))
FROM r GROUP BY store_code
UNION ALL
SELECT 'month', NULL, month, count(*), CAST(sum(gross_sales) AS DECIMAL(38,4)),
       CAST(sum(net_revenue) AS DECIMAL(38,4))
FROM r GROUP BY month
UNION ALL
SELECT 'all', NULL, NULL, count(*), CAST(sum(gross_sales) AS DECIMAL(38,4)),
       CAST(sum(net_revenue) AS DECIMAL(38,4))
FROM r
