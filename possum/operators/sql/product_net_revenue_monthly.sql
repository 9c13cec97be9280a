-- Net revenue per product and month: goods discounts on the line they name, the rest in proportion to the lines' amounts.
WITH r AS (SELECT store_code, business_date, bill_id, sum(net_revenue) AS net FROM {{bill_revenue}} x GROUP BY ALL),
b AS (
    SELECT r.*, r.net + coalesce(g.goods_discount, 0) AS shared
    FROM r LEFT JOIN {{goods_discount}} g USING (store_code, business_date, bill_id)),
l AS (SELECT DISTINCT ON (id, bill_id, cuahang_id) * FROM hoadon_chitiethanghoa WHERE trangthai = 4),
a AS (SELECT cuahang_id, bill_id, sum(coalesce(thanhtien, 0)) AS amount FROM l GROUP BY ALL),
-- Each discount in the report's join of eligible bills, discounts and lines, by the line it names.
e AS (
    SELECT bill_id, store_code, business_date FROM {{eligible_bills}} x),
d AS (
    SELECT e.store_code, e.business_date, e.bill_id, n.id, sum(d.total) AS borne
    FROM e JOIN hoadon_giamgia d ON d.bill_id = e.bill_id AND d.cuahang_id = e.store_code AND d.trangthai = 4
    JOIN hoadon_chitiethanghoa n ON n.id = d.code2 AND n.bill_id = e.bill_id AND n.cuahang_id = e.store_code AND n.trangthai = 4
    GROUP BY ALL),
parts AS (
    SELECT b.business_date, l.hanghoa_id,
           CASE WHEN a.amount <> 0 THEN CAST(b.shared AS DOUBLE) * CAST(coalesce(l.thanhtien, 0) AS DOUBLE) / CAST(a.amount AS DOUBLE) ELSE 0 END
               - CAST(coalesce(d.borne, 0) AS DOUBLE) AS earned
    FROM b JOIN l ON l.bill_id = b.bill_id AND l.cuahang_id = b.store_code
    JOIN a ON a.bill_id = b.bill_id AND a.cuahang_id = b.store_code
    LEFT JOIN d ON d.id = l.id AND d.bill_id = b.bill_id AND d.store_code = b.store_code AND d.business_date = b.business_date
    UNION ALL
    SELECT b.business_date, NULL, CAST(b.shared AS DOUBLE)
    FROM b LEFT JOIN a ON a.bill_id = b.bill_id AND a.cuahang_id = b.store_code
    WHERE coalesce(a.amount, 0) = 0)
SELECT CAST(date_trunc('month', business_date) AS DATE) AS month, hanghoa_id, sum(earned) AS net_revenue
FROM parts GROUP BY ALL
