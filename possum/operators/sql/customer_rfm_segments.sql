-- Scores 1-5 from the share of customers with a strictly worse value.
WITH l AS {{customer_lifetime_value}},
b AS (SELECT khachhang_id, visits, gross,
             CAST(DATE '2025-10-21' - CAST(last_visit AS DATE) AS INTEGER) AS recency_days
      FROM l),
n AS (SELECT count(*) AS n FROM b),
s AS (
    SELECT khachhang_id, recency_days,
           CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / n.n) AS INTEGER)
               AS r_score,
           CAST(1 + floor(5 * (rank() OVER (ORDER BY visits) - 1) / n.n) AS INTEGER) AS f_score,
           CAST(1 + floor(5 * (rank() OVER (ORDER BY gross) - 1) / n.n) AS INTEGER) AS m_score
    FROM b, n)
SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR)
          AS segment
FROM s
