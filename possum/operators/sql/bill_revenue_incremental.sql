-- The stored report after a refresh from empty: every report row, any order.
SELECT * FROM {{bill_revenue}} r
