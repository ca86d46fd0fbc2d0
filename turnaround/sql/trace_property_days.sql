SELECT r.vacancy_id, r.vacancy_date, r.day_type, r.void_id
FROM dayrows r
WHERE r.property_id = '99999'
ORDER BY r.vacancy_date, r.vacancy_id, r.void_id ASC NULLS FIRST
