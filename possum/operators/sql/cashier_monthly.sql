-- Shift summaries per cashier and month.
SELECT cashier, date_trunc('month', business_date)::DATE AS month,
       count(DISTINCT shift_id) AS shifts, CAST(sum(bills) AS BIGINT) AS bills,
       CAST(sum(gross_sales) AS DECIMAL(38,4)) AS gross_sales,
       CAST(sum(net_revenue) AS DECIMAL(38,4)) AS net_revenue,
       CASE WHEN sum(gross_sales) = 0 THEN NULL
            ELSE CAST(sum(gross_sales) - sum(net_revenue) AS DOUBLE)
                 / CAST(sum(gross_sales) AS DOUBLE) END AS discount_share
FROM {{shift_summary}} s
GROUP BY cashier, date_trunc('month', business_date)::DATE
