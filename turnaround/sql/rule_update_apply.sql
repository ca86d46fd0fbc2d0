-- standalone
SELECT h.rule_name, h.offset_days,
       CASE WHEN h.rule_name IN (SELECT rule_name FROM rule_updates) THEN false ELSE h.is_active END AS is_active,
       h.effective_from, h.comment, h.updated_by, h.updated_at
FROM rule_history h
UNION ALL
SELECT rule_name, offset_days, true, effective_from, comment, updated_by, TIMESTAMP '2026-07-15 06:00:00'
FROM rule_updates
