-- The report's rows; only their order differs from the default report.
SELECT * FROM {{bill_revenue}} r
