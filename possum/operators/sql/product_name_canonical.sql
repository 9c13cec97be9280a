-- Per product, the tidy spelling on most lines (ties: smallest), spellings and lines.
WITH t AS (SELECT hanghoa_id, ten_hang,
                  trim(regexp_replace(nfc_normalize(ten_hang), '\s+', ' ', 'g')) AS name
           FROM hoadon_chitiethanghoa),
c AS (SELECT hanghoa_id, name, count(*) AS n FROM t GROUP BY ALL),
best AS (SELECT hanghoa_id, name FROM (
    SELECT *, row_number() OVER (PARTITION BY hanghoa_id ORDER BY name IS NULL, n DESC, name) AS k
    FROM c) WHERE k = 1)
SELECT t.hanghoa_id, any_value(best.name) AS name, count(DISTINCT t.ten_hang) AS spellings,
       count(*) AS lines
FROM t JOIN best ON best.hanghoa_id IS NOT DISTINCT FROM t.hanghoa_id
GROUP BY t.hanghoa_id
