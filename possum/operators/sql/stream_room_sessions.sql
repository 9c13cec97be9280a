-- Valid visits per store and room merged into sessions when a visit starts at
-- most 30 minutes after the latest finish so far.
WITH v AS (
    SELECT cuahang_id, room_id, start, finish,
           CAST(coalesce(sum, 0) + coalesce(vat, 0) + coalesce(phuphi, 0) AS DECIMAL(38,4)) AS g
    FROM hoadon
    WHERE trangthai = 4 AND room_id IS NOT NULL AND start IS NOT NULL AND finish IS NOT NULL
      AND finish >= start),
o AS (
    SELECT *, max(finish) OVER (PARTITION BY cuahang_id, room_id ORDER BY start, finish
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
    FROM v),
n AS (
    SELECT *, sum(CASE WHEN latest IS NULL OR start > latest + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY cuahang_id, room_id ORDER BY start, finish
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s
    FROM o)
SELECT cuahang_id, room_id, min(start) AS session_start, max(finish) AS session_end,
       count(*) AS bills, CAST(sum(g) AS DECIMAL(38,4)) AS gross_sales
FROM n
GROUP BY cuahang_id, room_id, s
