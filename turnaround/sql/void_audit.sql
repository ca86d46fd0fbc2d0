, busiest AS (
    SELECT vacancy_id FROM (
        SELECT vacancy_id, count(*) AS n FROM window_rows GROUP BY vacancy_id
    ) ORDER BY n DESC, vacancy_id LIMIT 1
)
SELECT d.void_id, d.void_reference, d.void_start_date, d.void_end_date, d.void_end_exclusive, d.void_reason, d.property_condition
FROM vac v JOIN vint d ON d.property_id = v.property_id
  AND d.void_start_date < v.vacancy_end_exclusive AND d.void_end_exclusive > v.vacancy_start_date
WHERE v.vacancy_id IN (SELECT vacancy_id FROM busiest)
ORDER BY d.void_start_date, d.void_id
