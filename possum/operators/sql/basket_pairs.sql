-- Product pairs on at least 1% of non-empty valid baskets.
WITH b AS (SELECT DISTINCT bill_id, hanghoa_id FROM hoadon_chitiethanghoa
           WHERE trangthai = 4 AND hanghoa_id IS NOT NULL),
total AS (SELECT count(DISTINCT bill_id) AS n FROM b),
item AS (SELECT hanghoa_id, count(*) AS n FROM b GROUP BY hanghoa_id),
pair AS (SELECT x.hanghoa_id AS product_a, y.hanghoa_id AS product_b, count(*) AS bills
         FROM b x JOIN b y ON x.bill_id = y.bill_id AND x.hanghoa_id < y.hanghoa_id
         GROUP BY ALL)
SELECT p.product_a, p.product_b, p.bills,
       p.bills / total.n::DOUBLE AS support,
       p.bills / ia.n::DOUBLE AS confidence_ab,
       p.bills / ib.n::DOUBLE AS confidence_ba,
       p.bills * total.n::DOUBLE / (ia.n::DOUBLE * ib.n::DOUBLE) AS lift
FROM pair p, total, item ia, item ib
WHERE ia.hanghoa_id = p.product_a AND ib.hanghoa_id = p.product_b
  AND p.bills >= 0.01 * total.n
