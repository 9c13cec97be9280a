-- Customers linked through a shared phone key or e-mail key, grouped transitively;
-- each group is named by its smallest id.
WITH RECURSIVE k AS (
    SELECT id,
           CASE WHEN length(d) = 11 AND d LIKE '84%' THEN '0' || d[3:] ELSE d END AS p,
           CASE WHEN length(trim(email)) > 0 THEN lower(trim(email)) END AS e
    FROM (SELECT *, regexp_replace(so_dien_thoai, '[^0-9]', '', 'g') AS d FROM khachhang)),
keys AS (
    SELECT id, 'p:' || p AS key FROM k WHERE length(p) = 10
    UNION SELECT id, 'e:' || e FROM k WHERE e IS NOT NULL),
links AS (SELECT DISTINCT a.id AS a, b.id AS b FROM keys a JOIN keys b USING (key)),
reach(a, b) AS (SELECT a, b FROM links
                UNION SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b),
person AS (SELECT k.id, coalesce(min(r.b), k.id) AS person_id
           FROM k LEFT JOIN reach r ON r.a = k.id GROUP BY k.id)
SELECT id, person_id, count(*) OVER (PARTITION BY person_id) AS members FROM person
