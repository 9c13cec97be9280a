-- Valid lines (one per id) of valid bills of the same store, per product and month,
-- named by the most frequent trimmed NFC spelling (ties: smallest).
WITH l AS (
    SELECT DISTINCT ON (l.id) l.id, l.hanghoa_id, l.ten_hang, l.soluong, l.thanhtien,
           date_trunc('month', b.start)::DATE AS month
    FROM hoadon_chitiethanghoa l
    JOIN hoadon b ON b.id = l.bill_id AND b.cuahang_id = l.cuahang_id
    WHERE l.trangthai = 4 AND b.trangthai = 4),
names AS (
    SELECT hanghoa_id, month, trim(nfc_normalize(ten_hang)) AS name, count(*) AS n
    FROM l GROUP BY ALL),
best AS (
    SELECT hanghoa_id, month, name FROM (
        SELECT *, row_number() OVER (PARTITION BY hanghoa_id, month
                                     ORDER BY name IS NULL, n DESC, name) AS k
        FROM names) WHERE k = 1)
SELECT l.hanghoa_id, l.month, any_value(best.name) AS product_name, count(*) AS lines,
       CAST(sum(l.soluong) AS DECIMAL(38,4)) AS quantity,
       CAST(sum(l.thanhtien) AS DECIMAL(38,4)) AS amount
FROM l JOIN best ON best.hanghoa_id IS NOT DISTINCT FROM l.hanghoa_id AND best.month = l.month
GROUP BY l.hanghoa_id, l.month
