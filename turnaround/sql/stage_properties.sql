SELECT * FROM prop
