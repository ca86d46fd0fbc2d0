SELECT * FROM ten
