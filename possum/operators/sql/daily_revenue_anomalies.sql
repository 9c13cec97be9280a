-- Store days more than 3 MADs from the median of the same weekday's last 8 weeks.
WITH d AS {{daily_store_revenue}},
h AS (
    SELECT a.store_code, a.business_date, a.gross_sales,
           list_sort(list(CAST(p.gross_sales AS DOUBLE))) AS hs
    FROM d a JOIN d p ON p.store_code = a.store_code
     AND p.business_date IN (a.business_date - 7, a.business_date - 14, a.business_date - 21,
                             a.business_date - 28, a.business_date - 35, a.business_date - 42,
                             a.business_date - 49, a.business_date - 56)
    GROUP BY a.store_code, a.business_date, a.gross_sales
    HAVING count(*) >= 4),
m AS (SELECT *, list_aggregate(hs, 'median') AS baseline FROM h),
s AS (SELECT store_code, business_date, gross_sales, baseline,
             list_aggregate(list_transform(hs, lambda v: abs(v - baseline)), 'median') AS mad
      FROM m)
SELECT store_code, business_date, gross_sales, baseline, mad,
       (CAST(gross_sales AS DOUBLE) - baseline) / mad AS score
FROM s
WHERE mad > 0 AND abs(CAST(gross_sales AS DOUBLE) - baseline) > 3 * mad
