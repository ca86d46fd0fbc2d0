SELECT * FROM vint
