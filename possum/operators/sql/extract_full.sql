-- Every discount row and column, unchanged.
SELECT * FROM hoadon_giamgia
