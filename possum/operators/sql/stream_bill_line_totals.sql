-- Valid lines, once per id, totalled per bill and store code.
WITH l AS (SELECT DISTINCT ON (id) * FROM hoadon_chitiethanghoa WHERE trangthai = 4)
SELECT bill_id, cuahang_id, count(*) AS lines,
       CAST(sum(soluong) AS DECIMAL(38,4)) AS quantity,
       CAST(sum(thanhtien) AS DECIMAL(38,4)) AS amount
FROM l
GROUP BY bill_id, cuahang_id
