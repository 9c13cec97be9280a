-- Valid bills per month and VAT rate (percent to one decimal, halves away from zero).
WITH b AS (
    SELECT date_trunc('month', start)::DATE AS month, vat, sum,
           CAST(round(vat * 10000) AS HUGEINT) AS v, CAST(round(sum * 10000) AS HUGEINT) AS s
    FROM hoadon
    WHERE trangthai = 4 AND sum > 0 AND vat IS NOT NULL)
SELECT month,
       CAST(sign(v) * ((2000 * abs(v) + s) // (2 * s)) AS DECIMAL(38,1)) / 10 AS rate_pct,
       count(*) AS bills, CAST(sum(vat) AS DECIMAL(38,4)) AS vat,
       CAST(sum(sum) AS DECIMAL(38,4)) AS subtotal
FROM b
GROUP BY ALL
