-- Per store and day, the most valid visits in progress at one instant and the
-- first instant reaching it; visits are cut into day pieces at midnight.
WITH v AS (
    SELECT cuahang_id AS store_code, start, finish FROM hoadon
    WHERE trangthai = 4 AND finish IS NOT NULL AND finish > start),
p AS (
    SELECT store_code, start, finish, d::DATE AS day
    FROM v, generate_series(CAST(start AS DATE),
                            CAST(finish - INTERVAL 1 MICROSECOND AS DATE), INTERVAL 1 DAY) t(d)),
e AS (
    SELECT store_code, day, greatest(start, CAST(day AS TIMESTAMP)) AS ts, 1 AS delta FROM p
    UNION ALL
    SELECT store_code, day, finish, -1 FROM p WHERE finish < CAST(day AS TIMESTAMP) + INTERVAL 1 DAY),
-- visits in progress just after each instant
c AS (
    SELECT DISTINCT store_code, day, ts,
           sum(delta) OVER (PARTITION BY store_code, day ORDER BY ts
                            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
    FROM e)
SELECT store_code, day, CAST(max(n) AS BIGINT) AS peak,
       min(ts) FILTER (WHERE n = peak_n) AS peak_at
FROM (SELECT *, max(n) OVER (PARTITION BY store_code, day) AS peak_n FROM c)
GROUP BY store_code, day
