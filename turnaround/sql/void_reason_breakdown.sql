SELECT void_reason_code, void_property_condition_code,
       max(void_reason) AS void_reason, max(void_property_condition) AS void_property_condition,
       count(*) AS untenantable_days, count(DISTINCT vacancy_id) AS vacancy_count,
       count(*) / sum(count(*)) OVER () AS untenantable_share
FROM window_rows
WHERE void_id IS NOT NULL
GROUP BY void_reason_code, void_property_condition_code
