-- Per store, the ten goods (room time excluded) with the largest amount.
WITH l AS (
    SELECT DISTINCT ON (l.id) l.id, l.cuahang_id AS store_code, l.hanghoa_id,
           l.soluong, l.thanhtien
    FROM hoadon_chitiethanghoa l
    JOIN hoadon b ON b.id = l.bill_id AND b.cuahang_id = l.cuahang_id
    WHERE l.trangthai = 4 AND b.trangthai = 4
      AND (l.hanghoa_id IS NULL OR l.hanghoa_id <> 1)),
p AS (SELECT store_code, hanghoa_id, CAST(sum(thanhtien) AS DECIMAL(38,4)) AS amount,
             CAST(sum(soluong) AS DECIMAL(38,4)) AS quantity
      FROM l GROUP BY store_code, hanghoa_id)
SELECT store_code, rank, hanghoa_id, amount, quantity FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY store_code
                                      ORDER BY amount DESC NULLS LAST, hanghoa_id) AS INTEGER)
              AS rank
    FROM p) WHERE rank <= 10
