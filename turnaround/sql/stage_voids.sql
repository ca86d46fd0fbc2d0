SELECT * FROM vd
