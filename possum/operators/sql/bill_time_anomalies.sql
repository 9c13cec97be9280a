-- Bills with open, negative or over-12-hour visits, or entered more than a day late.
SELECT * FROM (
    SELECT id, cuahang_id, start, finish, created_date,
           finish IS NULL AS open_visit,
           coalesce(finish < start, false) AS negative_duration,
           coalesce(epoch_us(finish) - epoch_us(start) > 12 * 3600000000, false) AS over_12h,
           coalesce(epoch_us(created_date) - epoch_us(start) > 86400000000, false) AS entered_late
    FROM hoadon)
WHERE open_visit OR negative_duration OR over_12h OR entered_late
