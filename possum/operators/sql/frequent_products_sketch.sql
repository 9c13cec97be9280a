-- Per month, products on at least 1% of valid lines of known bills, with exact counts.
WITH l AS (SELECT date_trunc('month', b.start)::DATE AS month, l.hanghoa_id
           FROM hoadon_chitiethanghoa l JOIN hoadon b ON b.id = l.bill_id
           WHERE l.trangthai = 4),
c AS (SELECT month, hanghoa_id, count(*) AS c FROM l GROUP BY ALL),
t AS (SELECT month, sum(c) AS n FROM c GROUP BY month)
SELECT c.month, c.hanghoa_id, CAST(c.c AS DOUBLE) AS lines_approx,
       CAST(t.n AS BIGINT) AS month_lines
FROM c JOIN t USING (month)
WHERE c.c >= 0.01 * t.n
