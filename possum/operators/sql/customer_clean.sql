-- Customers with tidy title-case names, 10-digit phones and lower-case e-mails.
WITH c AS (
    SELECT *, trim(regexp_replace(nfc_normalize(ten_khach_hang), '\s+', ' ', 'g')) AS tidy_name,
           regexp_replace(so_dien_thoai, '[^0-9]', '', 'g') AS digits
    FROM khachhang),
p AS (
    SELECT *, CASE WHEN length(digits) = 11 AND digits LIKE '84%' THEN '0' || digits[3:]
                   ELSE digits END AS local
    FROM c)
SELECT id,
       array_to_string(list_transform(string_split(lower(tidy_name), ' '),
                                      lambda w: upper(w[1]) || w[2:]), ' ') AS name,
       CASE WHEN length(local) = 10 THEN local END AS phone,
       CASE WHEN length(trim(email)) > 0 THEN lower(trim(email)) END AS email,
       ngay_sinh AS birth_date, diem_tich_luy AS points, cuahang_id AS home_store,
       created_date
FROM p
