-- Reconciled discount amounts and gross sales per store and month.
WITH r AS {{bill_revenue}},
d AS {{bill_revenue_reconcile}}
SELECT r.store_code, date_trunc('month', r.business_date)::DATE AS month,
       CAST(sum(r.gross_sales) AS DECIMAL(38,4)) AS gross_sales,
       CAST(sum(d.goods) AS DECIMAL(38,4)) AS goods,
       CAST(sum(d.customer) AS DECIMAL(38,4)) AS customer,
       CAST(sum(d.invoice) AS DECIMAL(38,4)) AS invoice,
       CASE WHEN sum(r.gross_sales) = 0 THEN NULL
            ELSE CAST(sum(d.goods) + sum(d.customer) + sum(d.invoice) AS DOUBLE)
                 / CAST(sum(r.gross_sales) AS DOUBLE) END AS discount_share
FROM r JOIN d USING (store_code, business_date, bill_id)
GROUP BY r.store_code, date_trunc('month', r.business_date)::DATE
