SELECT * FROM resolved
