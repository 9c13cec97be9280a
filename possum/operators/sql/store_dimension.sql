-- One row per store code: live row first, then newest, then largest id.
SELECT code, id, trim(nfc_normalize(name)) AS name, dia_chi, so_phong, trangthai, rows
FROM (
    SELECT *, count(*) OVER (PARTITION BY code) AS rows,
           row_number() OVER (PARTITION BY code ORDER BY (trangthai = 4) DESC,
                              created_date DESC NULLS LAST, id DESC) AS k
    FROM cuahang)
WHERE k = 1
