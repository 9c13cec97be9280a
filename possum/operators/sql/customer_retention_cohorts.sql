-- Of the customers whose first visit was in a month, how many came in each month from then on.
WITH v AS (SELECT DISTINCT khachhang_id, CAST(date_trunc('month', start) AS DATE) AS month
           FROM hoadon WHERE trangthai = 4 AND khachhang_id IS NOT NULL),
f AS (SELECT khachhang_id, min(month) AS cohort_month FROM v GROUP BY ALL),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY ALL),
c AS (SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, count(*) AS customers
      FROM v JOIN f USING (khachhang_id) GROUP BY ALL)
SELECT cohort_month, months_since, cohort_size, customers, customers / cohort_size AS retention
FROM c JOIN s USING (cohort_month)
