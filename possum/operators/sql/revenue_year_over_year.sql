-- Store-month net revenue against the same month a year earlier, ranked per month.
WITH m AS (SELECT store_code, month, net_revenue FROM {{monthly_revenue_rollup}} x
           WHERE level = 'store_month')
SELECT a.store_code, a.month, a.net_revenue, p.net_revenue AS prior_year,
       CASE WHEN p.net_revenue IS NULL OR p.net_revenue = 0 THEN NULL
            ELSE CAST(a.net_revenue - p.net_revenue AS DOUBLE)
                 / CAST(abs(p.net_revenue) AS DOUBLE) END AS growth,
       CAST(dense_rank() OVER (PARTITION BY a.month ORDER BY a.net_revenue DESC) AS INTEGER)
           AS rank_in_month
FROM m a
LEFT JOIN m p ON p.store_code = a.store_code AND p.month = (a.month - INTERVAL 12 MONTH)::DATE
