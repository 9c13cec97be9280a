-- Bills breaking a basic rule, with the first rule broken.
SELECT * FROM (
    SELECT b.id, b.cuahang_id,
           CASE WHEN b.created_date IS NULL THEN 'no_created_date'
                WHEN NOT EXISTS (SELECT 1 FROM ca s WHERE s.id = b.ca_id
                                 AND s.cuahang_id = b.cuahang_id) THEN 'no_shift'
                WHEN b.finish < b.start THEN 'finish_before_start' END AS reason
    FROM hoadon b)
WHERE reason IS NOT NULL
