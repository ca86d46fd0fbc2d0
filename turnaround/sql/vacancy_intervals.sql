SELECT * FROM vac
