-- Every discount row with its bill's start, room and status (same id and store).
SELECT d.id, d.bill_id, d.cuahang_id, d.code1, d.code2, d.total, d.trangthai,
       b.start AS bill_start, b.room_id AS bill_room, b.trangthai AS bill_status
FROM hoadon_giamgia d
LEFT JOIN hoadon b ON b.id = d.bill_id AND b.cuahang_id = d.cuahang_id
