-- Per report row: the three discount amounts (missing as 0), their sum and
-- gross - net - sum, which is 0 when the report is right.
WITH r AS {{bill_revenue}},
goods AS {{goods_discount}},
cust AS {{customer_discount}},
inv AS {{invoice_discount}}
SELECT r.store_code, r.business_date, r.bill_id,
       CAST(COALESCE(g.goods_discount, 0) AS DECIMAL(38,4)) AS goods,
       CAST(COALESCE(c.customer_discount, 0) AS DECIMAL(38,4)) AS customer,
       CAST(COALESCE(i.invoice_discount, 0) AS DECIMAL(38,4)) AS invoice,
       CAST(COALESCE(g.goods_discount, 0) + COALESCE(c.customer_discount, 0)
            + COALESCE(i.invoice_discount, 0) AS DECIMAL(38,4)) AS discount_total,
       CAST(r.gross_sales - r.net_revenue - COALESCE(g.goods_discount, 0)
            - COALESCE(c.customer_discount, 0) - COALESCE(i.invoice_discount, 0)
            AS DECIMAL(38,4)) AS gap
FROM r
LEFT JOIN goods g USING (store_code, business_date, bill_id)
LEFT JOIN cust c USING (store_code, business_date, bill_id)
LEFT JOIN inv i USING (store_code, business_date, bill_id)
