-- Discounts naming a line that is missing, on another bill or store, or not valid.
WITH d AS (SELECT DISTINCT ON (id) id, bill_id, cuahang_id, code1, code2
           FROM hoadon_giamgia WHERE code2 IS NOT NULL)
SELECT d.id, d.bill_id, d.code1, d.code2,
       CASE WHEN NOT EXISTS (SELECT 1 FROM hoadon_chitiethanghoa l WHERE l.id = d.code2)
                THEN 'no_line'
            WHEN NOT EXISTS (SELECT 1 FROM hoadon_chitiethanghoa l
                             WHERE l.id = d.code2 AND l.bill_id = d.bill_id)
                THEN 'other_bill'
            WHEN NOT EXISTS (SELECT 1 FROM hoadon_chitiethanghoa l
                             WHERE l.id = d.code2 AND l.bill_id = d.bill_id
                               AND l.cuahang_id = d.cuahang_id)
                THEN 'other_store'
            ELSE 'line_not_valid' END AS problem
FROM d
WHERE NOT EXISTS (SELECT 1 FROM hoadon_chitiethanghoa l
                  WHERE l.id = d.code2 AND l.bill_id = d.bill_id
                    AND l.cuahang_id = d.cuahang_id AND l.trangthai = 4)
