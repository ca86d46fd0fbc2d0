-- standalone
WITH hist AS (
    SELECT h.rule_name, h.offset_days,
           CASE WHEN h.rule_name IN (SELECT rule_name FROM rule_updates) THEN false ELSE h.is_active END AS is_active,
           h.effective_from, h.updated_at
    FROM rule_history h
    UNION ALL
    SELECT rule_name, offset_days, true, effective_from, TIMESTAMP '2026-07-15 06:00:00' FROM rule_updates
), pub AS (
    SELECT rule_name, offset_days, effective_from FROM (
        SELECT *, row_number() OVER (PARTITION BY rule_name
            ORDER BY effective_from DESC NULLS LAST, updated_at DESC NULLS LAST, offset_days DESC) AS rn
        FROM hist WHERE coalesce(is_active, true)
    ) WHERE rn = 1
)
SELECT u.rule_name, u.offset_days AS intended_offset_days, u.effective_from AS intended_effective_from,
       p.offset_days AS published_offset_days, p.effective_from AS published_effective_from,
       coalesce(u.offset_days = p.offset_days AND u.effective_from = p.effective_from, false) AS matches
FROM rule_updates u LEFT JOIN pub p ON p.rule_name = u.rule_name
