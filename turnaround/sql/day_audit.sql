, busiest AS (
    SELECT vacancy_id FROM (
        SELECT vacancy_id, count(*) AS n FROM window_rows GROUP BY vacancy_id
    ) ORDER BY n DESC, vacancy_id LIMIT 1
)
SELECT r.vacancy_id, r.vacancy_date, r.day_type, r.vacancy_day_count, r.tenantable_day_count, r.untenantable_day_count,
       r.other_day_count, r.void_id, r.void_reference, r.void_reason
FROM window_rows r
WHERE r.vacancy_id IN (SELECT vacancy_id FROM busiest)
ORDER BY r.vacancy_date, r.void_id ASC NULLS FIRST
