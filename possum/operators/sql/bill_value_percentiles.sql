-- Exact interpolated percentiles of gross sales and visit hours per store.
SELECT store_code, count(*) AS bills,
       quantile_cont(CAST(gross_sales AS DOUBLE), 0.5) AS median_gross,
       quantile_cont(CAST(gross_sales AS DOUBLE), 0.9) AS p90_gross,
       quantile_cont(CASE WHEN finish >= start
                          THEN (epoch_us(finish) - epoch_us(start)) / 3.6e9 END, 0.5)
           AS median_hours
FROM {{bill_revenue}} r
GROUP BY store_code
