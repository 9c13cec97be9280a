-- Bills with no shift of the same id and store.
SELECT b.id, b.cuahang_id, b.ca_id,
       CASE WHEN b.ca_id IS NULL THEN 'no_shift_id'
            WHEN NOT EXISTS (SELECT 1 FROM ca s WHERE s.id = b.ca_id) THEN 'unknown_shift'
            ELSE 'store_mismatch' END AS problem
FROM hoadon b
WHERE NOT EXISTS (SELECT 1 FROM ca s WHERE s.id = b.ca_id AND s.cuahang_id = b.cuahang_id)
