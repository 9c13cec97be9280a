-- Lines and discounts whose store differs from their bill's, once per id.
SELECT DISTINCT 'line' AS source, l.id, l.bill_id, l.cuahang_id AS row_store,
       b.cuahang_id AS bill_store
FROM hoadon_chitiethanghoa l JOIN hoadon b ON b.id = l.bill_id
WHERE l.cuahang_id <> b.cuahang_id
UNION ALL
SELECT DISTINCT 'discount', d.id, d.bill_id, d.cuahang_id, b.cuahang_id
FROM hoadon_giamgia d JOIN hoadon b ON b.id = d.bill_id
WHERE d.cuahang_id <> b.cuahang_id
