SELECT * FROM active_rules
