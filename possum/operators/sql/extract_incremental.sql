-- Bills created strictly after the raw copy's newest load stamp, cut to
-- milliseconds and read as a UTC wall-clock time.
SELECT h.*
FROM hoadon h
WHERE h.created_date > (
    SELECT date_trunc('millisecond', max(loaded_at_ts) AT TIME ZONE 'UTC')
    FROM raw_transactions)
