-- standalone
SELECT * FROM rule_history
