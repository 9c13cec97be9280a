-- Daily net revenue per store with a running total and a seven-day moving sum.
WITH d AS {{daily_store_revenue}}
SELECT a.store_code, a.business_date, a.net_revenue,
       CAST((SELECT sum(b.net_revenue) FROM d b
             WHERE b.store_code = a.store_code AND b.business_date <= a.business_date)
            AS DECIMAL(38,4)) AS cumulative,
       CAST((SELECT sum(b.net_revenue) FROM d b
             WHERE b.store_code = a.store_code
               AND b.business_date BETWEEN a.business_date - INTERVAL 6 DAY AND a.business_date)
            AS DECIMAL(38,4)) AS last_7_days
FROM d a
