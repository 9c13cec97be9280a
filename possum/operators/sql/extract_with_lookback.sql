-- Bills created after the newest loaded cursor minus three days.
SELECT h.*
FROM hoadon h
WHERE h.created_date > (SELECT max(created_date) - INTERVAL 3 DAY FROM raw_transactions)
